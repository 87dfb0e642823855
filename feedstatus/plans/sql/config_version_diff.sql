-- Route counts that differ between configurations 101 and 102.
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
c AS (
  SELECT store_name, prefix, count(*) FILTER (WHERE config_id = 101) AS old_count,
         count(*) FILTER (WHERE config_id = 102) AS new_count
  FROM all_routes WHERE enabled AND config_id IN (101, 102) GROUP BY ALL
)
SELECT * FROM c WHERE old_count <> new_count
