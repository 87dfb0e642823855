-- Every action on each allowed item's latest dated day, ties kept.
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
latest AS (SELECT h.* FROM hist h JOIN mx ON h.mk = mx.mk AND h.process_date = mx.md)
SELECT i.item_number, l.process_date, l.action,
       CASE WHEN upper(rtrim(l.action)) = 'D' THEN 'Delete' END AS delete_flag
FROM items i LEFT JOIN latest l ON l.mk = i.mk
