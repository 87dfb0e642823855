-- The ten keys with the most rows in feed, history and catalog, and their share of each.
WITH keys AS (
  SELECT 'feed' AS source, upper(rtrim(item_number)) AS match_key FROM vendor_lines
  UNION ALL
  SELECT 'history', CASE WHEN project_code IS NULL AND item_no IS NULL THEN NULL
                         ELSE upper(rtrim(coalesce(project_code, '') || coalesce(item_no, ''))) END
  FROM item_actions
  UNION ALL
  SELECT 'catalog', upper(rtrim(item_number)) FROM catalog_items
),
counts AS (
  SELECT source, match_key, count(*) AS rows, sum(count(*)) OVER (PARTITION BY source) AS total
  FROM keys WHERE match_key IS NOT NULL GROUP BY source, match_key
),
ranked AS (
  SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY rows DESC, match_key) AS INTEGER) AS rank,
         match_key, rows, rows / total AS share
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
