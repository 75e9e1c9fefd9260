WITH sales AS (
  SELECT category, region, product_id, product_name, total_amount, quantity, profit_margin
  FROM sale_rows
), by_region AS (
  SELECT region, CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(total_amount) AS total_sales
  FROM sales GROUP BY region
)
SELECT CAST(row_number() OVER (ORDER BY total_quantity ASC NULLS LAST, region ASC NULLS LAST) AS BIGINT) AS position,
       region, total_quantity, total_sales
FROM by_region
