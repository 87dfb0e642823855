-- History keys with several actions on their latest date.
WITH h AS (
  SELECT upper(rtrim(coalesce(project_code, '') || coalesce(item_no, ''))) AS mk, process_date,
         upper(rtrim(action)) AS code
  FROM item_actions WHERE process_date IS NOT NULL
),
mx AS (SELECT mk, max(process_date) AS md FROM h GROUP BY 1)
SELECT h.mk AS match_key, mx.md AS latest_date, count(*) AS tied_rows,
       coalesce(list_sort(list(DISTINCT h.code) FILTER (WHERE h.code IS NOT NULL)), []) AS actions,
       coalesce(bool_or(h.code = 'D'), false) AS has_delete
FROM h JOIN mx ON h.mk = mx.mk AND h.process_date = mx.md
GROUP BY 1, 2 HAVING count(*) >= 2
