WITH labels AS (
  SELECT 'category' AS column_name, category AS variant FROM sale_rows WHERE category IS NOT NULL
  UNION ALL
  SELECT 'region', region FROM sale_rows WHERE region IS NOT NULL
), counted AS (
  SELECT column_name, lower(trim(variant)) AS folded_label, variant, CAST(count(*) AS BIGINT) AS rows
  FROM labels GROUP BY column_name, variant
)
SELECT column_name, folded_label, variant, rows
FROM counted c
WHERE (SELECT count(*) FROM counted o WHERE o.column_name = c.column_name AND o.folded_label = c.folded_label) >= 2
