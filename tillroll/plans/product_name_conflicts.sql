WITH sales AS (
  SELECT category, region, product_id, product_name, total_amount, quantity, profit_margin
  FROM sale_rows
)
SELECT product_id, CAST(count(DISTINCT product_name) AS BIGINT) AS name_count, CAST(count(*) AS BIGINT) AS row_count
FROM sales WHERE product_id IS NOT NULL
GROUP BY product_id HAVING count(DISTINCT product_name) >= 2
