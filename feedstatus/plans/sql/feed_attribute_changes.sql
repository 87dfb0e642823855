WITH once AS (
    SELECT DISTINCT ON (file_name, loaded_at, row_pos) * FROM vendor_lines
    WHERE item_number IS NOT NULL AND vendor_name IS NOT NULL
), compared AS (
    SELECT file_name, row_pos, loaded_at, item_number, lag(received_at) OVER w AS previous_received_at,
           lag(sell_price) OVER w AS old_price, sell_price AS new_price,
           upper(rtrim(item_name, ' ')) IS DISTINCT FROM lag(upper(rtrim(item_name, ' '))) OVER w AS d_item_name,
           upper(rtrim(mfr_name, ' ')) IS DISTINCT FROM lag(upper(rtrim(mfr_name, ' '))) OVER w AS d_mfr_name,
           upper(rtrim(part_number, ' ')) IS DISTINCT FROM lag(upper(rtrim(part_number, ' '))) OVER w AS d_part_number,
           sell_price IS DISTINCT FROM lag(sell_price) OVER w AS d_sell_price,
           upper(rtrim(uom, ' ')) IS DISTINCT FROM lag(upper(rtrim(uom, ' '))) OVER w AS d_uom,
           upper(rtrim(vendor_part_number, ' ')) IS DISTINCT FROM lag(upper(rtrim(vendor_part_number, ' '))) OVER w AS d_vendor_part_number
    FROM once
    WINDOW w AS (PARTITION BY upper(rtrim(item_number, ' ')), upper(rtrim(vendor_name, ' '))
                 ORDER BY received_at, loaded_at, file_name, row_pos)
), listed AS (
    SELECT *, list_filter([
           CASE WHEN d_item_name THEN 'item_name' END,
           CASE WHEN d_mfr_name THEN 'mfr_name' END,
           CASE WHEN d_part_number THEN 'part_number' END,
           CASE WHEN d_sell_price THEN 'sell_price' END,
           CASE WHEN d_uom THEN 'uom' END,
           CASE WHEN d_vendor_part_number THEN 'vendor_part_number' END], lambda x: x IS NOT NULL) AS changed_columns
    FROM compared WHERE previous_received_at IS NOT NULL
)
SELECT file_name, row_pos, loaded_at, item_number, previous_received_at, changed_columns, old_price, new_price
FROM listed WHERE len(changed_columns) > 0
