WITH sales AS (
  SELECT DISTINCT 'sale_rows_text' AS feed, sale_id, item_name FROM sale_rows_text
  UNION ALL
  SELECT DISTINCT 'sale_rows_legacy', CAST(sale_id AS VARCHAR), item_name FROM sale_rows_legacy
), codes AS (
  SELECT DISTINCT lower(regexp_replace(product_name, '^\s+|\s+$', '', 'g')) AS name, product_id
  FROM sale_rows WHERE product_id IS NOT NULL
)
SELECT feed, sale_id, CASE WHEN count(product_id) = 1 THEN min(product_id) END AS product_id, count(product_id) AS candidate_count
FROM sales LEFT JOIN codes ON lower(regexp_replace(item_name, '^\s+|\s+$', '', 'g')) = name
GROUP BY feed, sale_id
