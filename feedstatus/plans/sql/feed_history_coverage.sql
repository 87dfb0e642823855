-- Per allowed prefix: distinct feed spellings with dated history, with a listing, or with neither.
WITH items AS (
  SELECT DISTINCT item_number, upper(rtrim(item_number)) AS mk
  FROM vendor_lines
  WHERE substr(item_number, 1, 4) IN ('AA01','AA02','BB01','CC01','DD01','DD02','EE01','FF01')
),
dated AS (
  SELECT DISTINCT upper(rtrim(coalesce(project_code, '') || coalesce(item_no, ''))) AS mk
  FROM item_actions WHERE process_date IS NOT NULL AND (project_code IS NOT NULL OR item_no IS NOT NULL)
),
listed AS (SELECT DISTINCT upper(rtrim(item_number)) AS mk FROM catalog_items),
flags AS (
  SELECT substr(i.item_number, 1, 4) AS prefix, d.mk IS NOT NULL AS dated, l.mk IS NOT NULL AS listed
  FROM items i LEFT JOIN dated d ON d.mk = i.mk LEFT JOIN listed l ON l.mk = i.mk
)
SELECT prefix, count(*) AS items, count(*) FILTER (WHERE dated) AS with_history,
       count(*) FILTER (WHERE listed) AS with_listing, count(*) FILTER (WHERE NOT dated AND NOT listed) AS with_neither
FROM flags GROUP BY prefix
