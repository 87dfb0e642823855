-- Each feed row's prefix and allow-list test.
SELECT file_name, row_pos, loaded_at, item_number, substr(item_number, 1, 4) AS prefix,
       coalesce(substr(item_number, 1, 4) IN ('AA01','AA02','BB01','CC01','DD01','DD02','EE01','FF01'), false) AS allowed
FROM vendor_lines
