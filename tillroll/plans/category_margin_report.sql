WITH sales AS (
  SELECT category, region, product_id, product_name, total_amount, quantity, profit_margin
  FROM sale_rows
), summary AS (
  SELECT category, region, sum(total_amount) AS total_sales, avg(profit_margin) AS avg_profit_margin,
         CAST(sum(quantity) AS BIGINT) AS total_quantity
  FROM sales GROUP BY category, region
), by_category AS (
  SELECT category, avg(CASE WHEN NOT isnan(avg_profit_margin) THEN avg_profit_margin END) AS avg_profit_margin
  FROM summary WHERE category IS NOT NULL GROUP BY category
)
SELECT CAST(row_number() OVER (ORDER BY avg_profit_margin DESC NULLS LAST, category ASC NULLS LAST) AS BIGINT) AS position,
       category, avg_profit_margin
FROM by_category
