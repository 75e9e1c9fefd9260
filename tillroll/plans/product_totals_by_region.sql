WITH sales AS (
  SELECT category, region, product_id, product_name, total_amount, quantity, profit_margin
  FROM sale_rows
)
SELECT region, product_id, product_name, CAST(sum(quantity) AS BIGINT) AS units_sold, sum(total_amount) AS total_revenue
FROM sales GROUP BY region, product_id, product_name
