-- Exact item numbers in more than one feed row.
SELECT item_number, count(*) AS rows, count(DISTINCT file_name) AS files
FROM vendor_lines WHERE item_number IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
