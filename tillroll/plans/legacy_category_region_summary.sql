WITH legacy_sales AS (
  SELECT category, "Region" AS region, CAST(sale_id AS VARCHAR) AS product_id, item_name AS product_name,
         sale_total AS total_amount, qty AS quantity, margin AS profit_margin, sale_id
  FROM sale_rows_legacy
)
SELECT category, region, sum(total_amount) AS total_sales, avg(profit_margin) AS avg_profit_margin,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM legacy_sales
GROUP BY category, region
