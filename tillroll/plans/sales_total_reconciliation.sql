WITH sales AS (
  SELECT category, region, product_id, product_name, total_amount, quantity, profit_margin
  FROM sale_rows
), summary AS (
  SELECT category, region, sum(total_amount) AS total_sales, avg(profit_margin) AS avg_profit_margin,
         CAST(sum(quantity) AS BIGINT) AS total_quantity
  FROM sales GROUP BY category, region
)
SELECT 'input' AS source, sum(total_amount) AS total_sales FROM sales
UNION ALL SELECT 'category_region_summary', sum(total_sales) FROM summary
UNION ALL SELECT 'region_summary', sum(t) FROM (SELECT sum(total_amount) AS t FROM sales GROUP BY region)
UNION ALL SELECT 'sales_by_category', sum(t) FROM (SELECT sum(total_sales) AS t FROM summary GROUP BY category)
UNION ALL SELECT 'sales_by_region_category', sum(t) FROM (SELECT sum(total_amount) AS t FROM sales GROUP BY region, category)
