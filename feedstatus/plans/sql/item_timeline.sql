WITH events AS (
  SELECT upper(rtrim(item_number, ' ')) AS match_key, received_at AS event_time, 'delivery' AS event_type, NULL::BOOLEAN AS is_delete FROM vendor_lines WHERE item_number IS NOT NULL
  UNION ALL
  SELECT upper(rtrim(coalesce(project_code, '') || coalesce(item_no, ''), ' ')), process_date, 'action', coalesce(upper(rtrim(action, ' ')) = 'D', false) FROM item_actions WHERE process_date IS NOT NULL
  UNION ALL
  SELECT upper(rtrim(item_number, ' ')), updated_at, 'listing', NULL FROM catalog_items WHERE item_number IS NOT NULL
), counted AS (
  SELECT match_key, event_time, event_type, count(*) AS rows, bool_or(is_delete) AS deletes FROM events GROUP BY ALL
)
SELECT match_key, event_time, event_type, rows,
       last_value(deletes IGNORE NULLS) OVER (PARTITION BY match_key ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS deleted,
       max(CASE WHEN event_type = 'delivery' THEN event_time END) OVER (
         PARTITION BY match_key ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS last_delivery_at
FROM counted
