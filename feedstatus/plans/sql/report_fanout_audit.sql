-- Report rows per allowed spelling: feed rows x max(ties, 1) x max(listings, 1).
WITH items AS (
  SELECT item_number, upper(rtrim(item_number)) AS mk, count(*) AS feed_rows
  FROM vendor_lines
  WHERE substr(item_number, 1, 4) IN ('AA01','AA02','BB01','CC01','DD01','DD02','EE01','FF01')
  GROUP BY item_number
),
hist AS (
  SELECT upper(rtrim(coalesce(project_code, '') || coalesce(item_no, ''))) AS mk, process_date
  FROM item_actions
  WHERE process_date IS NOT NULL AND (project_code IS NOT NULL OR item_no IS NOT NULL)
),
mx AS (SELECT mk, max(process_date) AS md FROM hist GROUP BY mk),
ties AS (SELECT h.mk, count(*) AS t FROM hist h JOIN mx ON h.mk = mx.mk AND h.process_date = mx.md GROUP BY h.mk),
cat AS (SELECT upper(rtrim(item_number)) AS mk, count(*) AS c FROM catalog_items GROUP BY 1)
SELECT i.item_number, i.feed_rows, coalesce(t.t, 0) AS latest_ties, coalesce(c.c, 0) AS listings,
       i.feed_rows * greatest(coalesce(t.t, 0), 1) * greatest(coalesce(c.c, 0), 1) AS report_rows
FROM items i LEFT JOIN ties t ON t.mk = i.mk LEFT JOIN cat c ON c.mk = i.mk
