-- Status date of each date on which feed rows were received.
WITH d AS (SELECT DISTINCT CAST(received_at AS DATE) AS run_date FROM vendor_lines)
SELECT run_date, (isodow(run_date) - 1)::INT AS weekday,
       CAST(run_date - CASE WHEN isodow(run_date) = 1 THEN 3 ELSE 1 END AS DATE) AS status_date
FROM d
