WITH sales AS (
  SELECT category, region, product_id, product_name, total_amount, quantity, profit_margin
  FROM sale_rows
), totals AS (
  SELECT region, product_id, product_name, CAST(sum(quantity) AS BIGINT) AS units_sold
  FROM sales GROUP BY region, product_id, product_name
)
SELECT region, product_id, units_sold FROM totals
ORDER BY region ASC NULLS LAST, product_id ASC NULLS LAST, product_name ASC NULLS LAST
LIMIT 20000
