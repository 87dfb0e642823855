-- The catalog as copied into the lake: every row, values unchanged.
SELECT item_number, catalog_date, catalog_desc, list_price, updated_at FROM catalog_items
