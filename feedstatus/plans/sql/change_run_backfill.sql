-- Routed rows of every working-day run of 2024, with the run date.
WITH year_feed AS (
  SELECT *, CAST(CAST(received_at AS DATE) + CASE isodow(CAST(received_at AS DATE)) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS DATE) AS run_date FROM vendor_lines
  WHERE CAST(CAST(received_at AS DATE) + CASE isodow(CAST(received_at AS DATE)) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
),
items AS (
  SELECT DISTINCT item_number, upper(rtrim(item_number)) AS mk
  FROM year_feed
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
),
report AS (
  SELECT f.run_date, f.file_name, f.row_pos, f.loaded_at, substr(f.item_number, 1, 4) AS prefix,
         CAST(f.run_date - CASE WHEN isodow(f.run_date) = 1 THEN 3 ELSE 1 END AS DATE) AS status_date, f.vendor_name, s.status, f.item_number, f.item_name,
         f.mfr_name, f.part_number, f.uom, f.vendor_part_number, f.sell_price
  FROM year_feed f
  LEFT JOIN status s ON s.item_number = f.item_number
),
doc AS (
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
routes AS (
  SELECT store_name, store_pos, prefix_pos, prefix FROM all_routes WHERE config_id = 102 AND enabled
),
routed AS (
  SELECT p.run_date, r.store_name, r.store_pos, r.prefix_pos, p.* EXCLUDE (run_date)
  FROM report p JOIN routes r ON p.prefix = r.prefix
)
SELECT * FROM routed
