-- Feed rows that get no status, with the reason.
SELECT file_name, row_pos, loaded_at, item_number, substr(item_number, 1, 4) AS prefix,
       CASE WHEN item_number IS NULL THEN 'null_key' ELSE 'prefix_not_allowed' END AS reason
FROM vendor_lines
WHERE item_number IS NULL
   OR substr(item_number, 1, 4) NOT IN ('AA01','AA02','BB01','CC01','DD01','DD02','EE01','FF01')
