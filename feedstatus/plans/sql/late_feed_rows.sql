-- Feed rows loaded on or after their covering run date.
WITH r AS (
  SELECT file_name, row_pos, received_at, loaded_at,
         CAST(CAST(received_at AS DATE) + CASE isodow(CAST(received_at AS DATE)) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS DATE)
           AS covering_run_date
  FROM vendor_lines
)
SELECT *, CAST(floor(epoch(loaded_at - CAST(covering_run_date AS TIMESTAMP)) / 86400) AS BIGINT) AS days_late
FROM r WHERE loaded_at >= CAST(covering_run_date AS TIMESTAMP)
