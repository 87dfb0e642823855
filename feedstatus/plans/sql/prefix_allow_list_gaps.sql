-- Feed prefixes off the allow-list, with what carries them and whether an enabled store routes them.
WITH off AS (
  SELECT substr(item_number, 1, 4) AS prefix, item_number, file_name, vendor_name
  FROM vendor_lines
  WHERE item_number IS NULL
     OR substr(item_number, 1, 4) NOT IN ('AA01','AA02','BB01','CC01','DD01','DD02','EE01','FF01')
),
doc AS (
  SELECT config_id,
         json_transform(body, '{"stores":[{"name":"VARCHAR","process":"BOOLEAN","vendorname4plprefix":["MAP(VARCHAR, VARCHAR)"]}]}') AS d
  FROM route_configs WHERE config_id = 102
),
stores AS (SELECT unnest(d.stores) AS st FROM doc),
routed AS (
  SELECT DISTINCT unnest(flatten(list_transform(st.vendorname4plprefix, lambda m: map_values(m)))) AS prefix
  FROM stores WHERE st.process
)
SELECT o.prefix, count(*) AS rows, count(DISTINCT o.item_number) AS distinct_items,
       count(DISTINCT o.file_name) AS files, count(DISTINCT o.vendor_name) AS vendors,
       o.prefix IS NOT NULL AND o.prefix IN (SELECT prefix FROM routed) AS routed
FROM off o GROUP BY o.prefix
