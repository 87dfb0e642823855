-- Every feed row with the statuses of its exact item number (status date 2024-06-14).
WITH items AS (
  SELECT DISTINCT item_number, upper(rtrim(item_number)) AS mk
  FROM vendor_lines
  WHERE substr(item_number, 1, 4) IN ('AA01','AA02','BB01','CC01','DD01','DD02','EE01','FF01')
),
hist AS (
  SELECT upper(rtrim(coalesce(project_code, '') || coalesce(item_no, ''))) AS mk, process_date, action
  FROM item_actions
  WHERE process_date IS NOT NULL AND (project_code IS NOT NULL OR item_no IS NOT NULL)
),
mx AS (SELECT mk, max(process_date) AS md FROM hist GROUP BY mk),
latest AS (SELECT h.mk, h.action FROM hist h JOIN mx ON h.mk = mx.mk AND h.process_date = mx.md),
cat AS (SELECT upper(rtrim(item_number)) AS mk, catalog_date FROM catalog_items),
status AS (
  SELECT i.item_number,
         CASE WHEN upper(rtrim(l.action)) = 'D' THEN 'Delete'
              WHEN c.catalog_date IS NOT NULL AND trim(c.catalog_date) <> '' THEN 'Change'
              ELSE 'Add' END AS status
  FROM items i LEFT JOIN latest l ON l.mk = i.mk LEFT JOIN cat c ON c.mk = i.mk
)
SELECT f.file_name, f.row_pos, f.loaded_at, substr(f.item_number, 1, 4) AS prefix,
       DATE '2024-06-14' AS status_date, f.vendor_name, s.status, f.item_number, f.item_name,
       f.mfr_name, f.part_number, f.uom, f.vendor_part_number, f.sell_price
FROM vendor_lines f
LEFT JOIN status s ON s.item_number = f.item_number
