-- Names per enabled store and working-day run date of 2024.
WITH doc AS (
  SELECT config_id, config_name,
         json_transform(body, '{"stores":[{"name":"VARCHAR","process":"BOOLEAN","vendorname4plprefix":["MAP(VARCHAR, VARCHAR)"],"distributionList":{"to":"VARCHAR","cc":"VARCHAR","from_replyTo":"VARCHAR","emailbody":"VARCHAR"}}]}') AS d
  FROM route_configs
),
stores AS (
  SELECT config_id, config_name, (generate_subscripts(d.stores, 1) - 1)::INT AS store_pos, unnest(d.stores) AS st
  FROM doc
),
entries AS (
  SELECT config_id, config_name, store_pos, st.name AS store_name, st.process AS enabled,
         flatten(list_transform(st.vendorname4plprefix, lambda m: map_entries(m))) AS es
  FROM stores
),
all_routes AS (
  SELECT config_id, config_name, store_pos, store_name, enabled,
         (generate_subscripts(es, 1) - 1)::INT AS prefix_pos, unnest(es).key AS vendor_label, unnest(es).value AS prefix
  FROM entries
),
days AS (
  SELECT CAST(d AS DATE) AS run_date FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5
),
runs AS (
  SELECT s.st.name AS store_name, run_date,
         CAST(run_date - CASE WHEN isodow(run_date) = 1 THEN 3 ELSE 1 END AS DATE) AS status_date
  FROM stores s, days WHERE s.config_id = 102 AND s.st.process
)
SELECT store_name, run_date, status_date, strftime(status_date, '%Y/%m/%d') AS search_date,
       store_name || ' Item Add/Change/Delete Report ' || strftime(status_date, '%Y-%m-%d') || ' ' AS subject,
       store_name || '_' || strftime(status_date, '%Y-%m-%d') || '.xlsx' AS attachment_name,
       strftime(status_date, '%m-%d-%Y') AS sheet_date
FROM runs
