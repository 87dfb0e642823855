WITH doc AS (
  SELECT config_id, config_name, saved_at,
         json_transform(body, '{"stores":[{"name":"VARCHAR","process":"BOOLEAN","vendorname4plprefix":["MAP(VARCHAR, VARCHAR)"]}]}') AS d
  FROM route_configs WHERE config_name = 'stores'
),
runs AS (
  SELECT CAST(day AS DATE) AS run_date, (
    SELECT arg_max(config_id, (saved_at, config_id)) FROM doc WHERE saved_at < day) AS config_id
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) t(day) WHERE isodow(day) < 6
),
stores AS (SELECT config_id, unnest(d.stores) AS st FROM doc),
routes AS (
  SELECT DISTINCT r.run_date, st.name AS store_name, unnest(flatten(list_transform(st.vendorname4plprefix, lambda m: map_values(m)))) AS prefix
  FROM stores JOIN runs r USING (config_id) WHERE st.process
),
items AS (
  SELECT DISTINCT run_date, item_number, upper(rtrim(item_number, ' ')) AS mk
  FROM vendor_lines JOIN runs ON received_at < run_date AND received_at >= run_date - CASE WHEN isodow(run_date) = 1 THEN 3 ELSE 1 END
  WHERE loaded_at < run_date AND substr(item_number, 1, 4) IN ('AA01','AA02','BB01','CC01','DD01','DD02','EE01','FF01')
),
hist AS (
  SELECT upper(rtrim(coalesce(project_code, '') || coalesce(item_no, ''), ' ')) AS mk, process_date,
         count(*) FILTER (WHERE upper(rtrim(action, ' ')) = 'D') AS deletes, count(*) AS n
  FROM item_actions WHERE process_date IS NOT NULL GROUP BY ALL
),
cat AS (
  SELECT upper(rtrim(item_number, ' ')) AS mk, coalesce(trim(catalog_date, ' ') <> '', false) AS listed FROM catalog_items GROUP BY ALL
),
states AS (
  SELECT i.run_date, i.item_number, i.mk,
         arg_max({'d': h.deletes, 'n': h.n}, h.process_date) FILTER (WHERE h.process_date < i.run_date) AS told, arg_max({'d': h.deletes, 'n': h.n}, h.process_date) AS now
  FROM items i LEFT JOIN hist h USING (mk) GROUP BY ALL
),
labelled AS (
  SELECT s.run_date, s.item_number,
         list_sort(list_distinct(flatten(list([
           CASE WHEN told.d > 0 THEN 'Delete' END, CASE WHEN told IS NULL OR told.n > told.d THEN CASE WHEN listed THEN 'Change' ELSE 'Add' END END])))) AS told_statuses,
         list_sort(list_distinct(flatten(list([
           CASE WHEN now.d > 0 THEN 'Delete' END, CASE WHEN now IS NULL OR now.n > now.d THEN CASE WHEN listed THEN 'Change' ELSE 'Add' END END])))) AS current_statuses
  FROM states s LEFT JOIN cat USING (mk) GROUP BY s.run_date, s.item_number
),
notices AS (
  SELECT DISTINCT l.run_date, r.store_name, l.item_number, told_statuses, current_statuses
  FROM labelled l JOIN routes r ON r.run_date = l.run_date AND r.prefix = substr(l.item_number, 1, 4)
)
SELECT * FROM notices WHERE told_statuses <> current_statuses
