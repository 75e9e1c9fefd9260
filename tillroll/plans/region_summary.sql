WITH sales AS (
  SELECT category, region, product_id, product_name, total_amount, quantity, profit_margin
  FROM sale_rows
)
SELECT region, CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(total_amount) AS total_sales
FROM sales GROUP BY region
