-- Feed keys written in several ways that compare equal.
SELECT upper(rtrim(item_number)) AS match_key, list_sort(list(DISTINCT item_number)) AS spellings,
       count(*) AS rows
FROM vendor_lines WHERE item_number IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT item_number) >= 2
