WITH items AS (
  SELECT DISTINCT item_number, upper(rtrim(item_number, ' ')) AS mk FROM vendor_lines
  WHERE substr(item_number, 1, 4) IN ('AA01','AA02','BB01','CC01','DD01','DD02','EE01','FF01')
),
hist AS (
  SELECT upper(rtrim(coalesce(project_code, '') || coalesce(item_no, ''), ' ')) AS mk, process_date, action
  FROM item_actions WHERE process_date IS NOT NULL
),
latest AS (SELECT * FROM hist QUALIFY rank() OVER (PARTITION BY mk ORDER BY process_date DESC) = 1),
cat AS (SELECT upper(rtrim(item_number, ' ')) AS mk, catalog_date FROM catalog_items)
SELECT substr(item_number, 1, 4) AS prefix,
       CASE WHEN upper(rtrim(action, ' ')) = 'D' THEN 'Delete' WHEN trim(catalog_date, ' ') <> '' THEN 'Change' ELSE 'Add' END AS status,
       count(DISTINCT item_number) AS items, max(process_date) AS last_action_at
FROM items LEFT JOIN latest USING (mk) LEFT JOIN cat USING (mk) GROUP BY ALL
