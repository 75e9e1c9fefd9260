WITH sales AS (
  SELECT category, region, product_id, product_name, total_amount, quantity, profit_margin
  FROM sale_rows
)
SELECT * FROM sales
