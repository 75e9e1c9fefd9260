WITH sales AS (
  SELECT category, region, product_id, product_name, total_amount, quantity, profit_margin
  FROM sale_rows
)
SELECT region, category, sum(total_amount) AS total_sales FROM sales GROUP BY region, category
