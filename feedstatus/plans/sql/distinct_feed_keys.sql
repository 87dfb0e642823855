-- Distinct allowed spellings with their match key and feed row count.
SELECT item_number, upper(rtrim(item_number)) AS match_key, count(*) AS feed_rows
FROM vendor_lines
WHERE substr(item_number, 1, 4) IN ('AA01','AA02','BB01','CC01','DD01','DD02','EE01','FF01')
GROUP BY item_number
