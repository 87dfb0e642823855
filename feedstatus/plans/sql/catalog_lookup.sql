-- Every catalog listing of each allowed feed spelling.
WITH items AS (
  SELECT DISTINCT item_number, upper(rtrim(item_number)) AS mk
  FROM vendor_lines
  WHERE substr(item_number, 1, 4) IN ('AA01','AA02','BB01','CC01','DD01','DD02','EE01','FF01')
)
SELECT i.item_number, c.item_number AS catalog_item_number, c.catalog_date,
       coalesce(c.catalog_date IS NOT NULL AND trim(c.catalog_date) <> '', false) AS listed
FROM items i LEFT JOIN catalog_items c ON upper(rtrim(c.item_number)) = i.mk
