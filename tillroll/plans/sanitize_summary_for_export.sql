WITH sales AS (
  SELECT category, region, product_id, product_name, total_amount, quantity, profit_margin
  FROM sale_rows
), summary AS (
  SELECT category, region, sum(total_amount) AS total_sales, avg(profit_margin) AS avg_profit_margin,
         CAST(sum(quantity) AS BIGINT) AS total_quantity
  FROM sales GROUP BY category, region
)
SELECT category, region, CASE WHEN isnan(total_sales) OR isinf(total_sales) THEN NULL ELSE CAST(CAST(total_sales AS VARCHAR) AS DECIMAL(38, 18)) END AS total_sales, CASE WHEN isnan(avg_profit_margin) OR isinf(avg_profit_margin) THEN NULL ELSE CAST(CAST(avg_profit_margin AS VARCHAR) AS DECIMAL(38, 18)) END AS avg_profit_margin, total_quantity
FROM summary
