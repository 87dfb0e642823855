WITH feed AS (
  SELECT upper(rtrim(item_number, ' ')) AS match_key, received_at, CAST(loaded_at AS DATE) = (SELECT max(CAST(loaded_at AS DATE)) FROM vendor_lines) AS is_new
  FROM vendor_lines WHERE item_number IS NOT NULL
), items AS (SELECT match_key, count(*) FILTER (WHERE is_new) AS new_rows, max(received_at) FILTER (WHERE NOT is_new) AS last_delivered_at FROM feed GROUP BY 1),
hist AS (
  SELECT upper(rtrim(coalesce(project_code, '') || coalesce(item_no, ''), ' ')) AS match_key, count(*) AS actions, max(process_date) AS last_action_at, count(*) FILTER (WHERE upper(rtrim(action, ' ')) = 'D') AS deletes
  FROM item_actions GROUP BY 1
), cat AS (
  SELECT upper(rtrim(item_number, ' ')) AS match_key, count(*) AS listings, list_sort(list(DISTINCT catalog_date) FILTER (WHERE trim(catalog_date, ' ') <> '')) AS catalog_dates
  FROM catalog_items GROUP BY 1
)
SELECT match_key, new_rows, last_delivered_at, coalesce(actions, 0) AS actions, last_action_at, coalesce(deletes, 0) AS deletes,
       coalesce(listings, 0) AS listings, coalesce(catalog_dates, []) AS catalog_dates
FROM items LEFT JOIN hist USING (match_key) LEFT JOIN cat USING (match_key) WHERE new_rows > 0
