WITH legacy_sales AS (
  SELECT category, "Region" AS region, CAST(sale_id AS VARCHAR) AS product_id, item_name AS product_name,
         sale_total AS total_amount, qty AS quantity, margin AS profit_margin, sale_id
  FROM sale_rows_legacy
)
SELECT region, product_id, product_name, units_sold, total_revenue, rank
FROM (
  SELECT region, product_id, product_name,
         CAST(sum(quantity) AS BIGINT) AS units_sold, sum(total_amount) AS total_revenue,
         CAST(row_number() OVER (PARTITION BY region ORDER BY sum(quantity) DESC NULLS LAST,
                                 product_id ASC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER) AS rank
  FROM legacy_sales
  GROUP BY region, product_id, product_name
) ranked
WHERE rank <= 5
