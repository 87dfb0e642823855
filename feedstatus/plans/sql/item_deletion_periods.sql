WITH dates AS (
    SELECT upper(rtrim(coalesce(project_code, '') || coalesce(item_no, ''), ' ')) AS match_key, process_date,
           count(*) FILTER (WHERE upper(rtrim(action, ' ')) = 'D') AS deletes
    FROM item_actions WHERE process_date IS NOT NULL GROUP BY 1, 2
), ended AS (
    SELECT d.match_key, d.process_date, d.deletes, min(a.process_date) AS deleted_until
    FROM dates d LEFT JOIN dates a ON a.match_key = d.match_key AND a.process_date > d.process_date AND a.deletes = 0
    WHERE d.deletes > 0 GROUP BY ALL
)
SELECT match_key, min(process_date) AS deleted_from, deleted_until, sum(deletes)::BIGINT AS delete_actions
FROM ended GROUP BY match_key, deleted_until
