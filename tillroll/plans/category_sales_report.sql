WITH sales AS (
  SELECT category, region, product_id, product_name, total_amount, quantity, profit_margin
  FROM sale_rows
), summary AS (
  SELECT category, region, sum(total_amount) AS total_sales, avg(profit_margin) AS avg_profit_margin,
         CAST(sum(quantity) AS BIGINT) AS total_quantity
  FROM sales GROUP BY category, region
), by_category AS (
  SELECT category, sum(total_sales) AS total_sales FROM summary GROUP BY category
)
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN total_sales IS NULL OR isnan(total_sales) THEN 1 ELSE 0 END,
                               total_sales DESC, category ASC NULLS LAST) AS BIGINT) AS position,
       category, total_sales
FROM by_category
