-- Catalog rows per date form.
WITH c AS (
  SELECT CASE WHEN catalog_date IS NULL THEN 'null'
              WHEN trim(catalog_date) = '' THEN 'blank'
              WHEN catalog_date = '1900-01-01' THEN 'sentinel'
              WHEN regexp_full_match(catalog_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'iso'
              WHEN regexp_full_match(catalog_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'us'
              ELSE 'other' END AS date_class
  FROM catalog_items
)
SELECT date_class, count(*) AS rows, date_class NOT IN ('null', 'blank') AS listed FROM c GROUP BY 1
