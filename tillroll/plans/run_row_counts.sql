WITH sales AS (
  SELECT category, region, product_id, product_name, total_amount, quantity, profit_margin
  FROM sale_rows
), summary AS (
  SELECT category, region, sum(total_amount) AS total_sales, avg(profit_margin) AS avg_profit_margin,
         CAST(sum(quantity) AS BIGINT) AS total_quantity
  FROM sales GROUP BY category, region
), top5 AS (
  SELECT * FROM (
    SELECT region, product_id, product_name,
           CAST(sum(quantity) AS BIGINT) AS units_sold, sum(total_amount) AS total_revenue,
           CAST(row_number() OVER (PARTITION BY region ORDER BY sum(quantity) DESC NULLS LAST,
                                   product_id ASC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER) AS rank
    FROM sales GROUP BY region, product_id, product_name
  ) ranked WHERE rank <= 5
)
SELECT 'input' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM sale_rows
UNION ALL SELECT 'summary_by_category_region', CAST(count(*) AS BIGINT) FROM summary
UNION ALL SELECT 'summary_by_region', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT region FROM sales)
UNION ALL SELECT 'top5', CAST(count(*) AS BIGINT) FROM top5
