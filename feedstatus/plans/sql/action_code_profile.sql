-- Action codes as the classification reads them.
SELECT upper(rtrim(action)) AS code, count(*) AS rows, count(process_date) AS dated_rows,
       coalesce(upper(rtrim(action)) = 'D', false) AS is_delete
FROM item_actions GROUP BY 1
