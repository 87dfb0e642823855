-- Every history row with its comparable key and delete test.
SELECT CASE WHEN project_code IS NULL AND item_no IS NULL THEN NULL
            ELSE upper(rtrim(coalesce(project_code, '') || coalesce(item_no, ''))) END AS match_key,
       process_date, action,
       coalesce(upper(rtrim(action)) = 'D', false) AS is_delete
FROM item_actions
