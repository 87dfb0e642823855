WITH hist AS (
  SELECT upper(rtrim(coalesce(project_code, '') || coalesce(item_no, ''), ' ')) AS match_key, process_date, coalesce(upper(rtrim(action, ' ')) = 'D', false) AS is_delete FROM item_actions WHERE process_date IS NOT NULL
), latest AS (
  SELECT match_key, process_date AS latest_date, bool_or(is_delete) AS deleted
  FROM hist WHERE (match_key, process_date) IN (SELECT (match_key, max(process_date)) FROM hist GROUP BY match_key) GROUP BY ALL
), cat AS (
  SELECT upper(rtrim(item_number, ' ')) AS match_key, bool_or(coalesce(trim(catalog_date, ' ') <> '', false)) AS listed, max(updated_at) AS catalog_updated_at FROM catalog_items GROUP BY 1
), feed AS (SELECT upper(rtrim(item_number, ' ')) AS match_key, count(*) AS feed_rows FROM vendor_lines GROUP BY 1)
SELECT match_key, CASE WHEN deleted THEN 'deleted_but_listed' ELSE 'active_but_unlisted' END AS conflict, latest_date, catalog_updated_at,
       coalesce(feed_rows, 0) AS feed_rows
FROM latest LEFT JOIN cat USING (match_key) LEFT JOIN feed USING (match_key) WHERE deleted = coalesce(listed, false)
