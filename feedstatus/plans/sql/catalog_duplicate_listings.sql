-- Catalog keys listed more than once.
SELECT upper(rtrim(item_number)) AS match_key, count(*) AS listings,
       count(*) FILTER (WHERE catalog_date IS NOT NULL AND trim(catalog_date) <> '') AS set_dates,
       count(DISTINCT item_number) AS spellings
FROM catalog_items GROUP BY 1 HAVING count(*) >= 2
