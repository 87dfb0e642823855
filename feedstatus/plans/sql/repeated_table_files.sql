-- Feed files landed twice or holding repeated rows.
WITH s AS (
  SELECT file_name, count(DISTINCT loaded_at) AS loads, count(*) AS rows FROM vendor_lines GROUP BY 1
),
d AS (SELECT file_name, count(*) AS n FROM (SELECT DISTINCT * FROM vendor_lines) GROUP BY 1)
SELECT s.file_name, s.loads, s.rows, s.rows - d.n AS repeated_rows
FROM s JOIN d ON s.file_name = d.file_name
WHERE s.loads > 1 OR s.rows > d.n
