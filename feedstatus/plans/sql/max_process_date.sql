-- Latest dated action per allowed feed spelling, items without history kept.
WITH items AS (
  SELECT DISTINCT item_number, upper(rtrim(item_number)) AS mk
  FROM vendor_lines
  WHERE substr(item_number, 1, 4) IN ('AA01','AA02','BB01','CC01','DD01','DD02','EE01','FF01')
),
hist AS (
  SELECT upper(rtrim(coalesce(project_code, '') || coalesce(item_no, ''))) AS mk, process_date
  FROM item_actions
  WHERE process_date IS NOT NULL AND (project_code IS NOT NULL OR item_no IS NOT NULL)
)
SELECT i.item_number, max(h.process_date) AS max_process_date
FROM items i LEFT JOIN hist h ON h.mk = i.mk
GROUP BY i.item_number
