WITH sales AS (
  SELECT category, region, product_id, product_name, total_amount, quantity, profit_margin
  FROM sale_rows
), top5 AS (
  SELECT * FROM (
    SELECT region, product_id, product_name,
           CAST(sum(quantity) AS BIGINT) AS units_sold, sum(total_amount) AS total_revenue,
           CAST(row_number() OVER (PARTITION BY region ORDER BY sum(quantity) DESC NULLS LAST,
                                   product_id ASC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER) AS rank
    FROM sales GROUP BY region, product_id, product_name
  ) ranked WHERE rank <= 5
), top_labelled AS (
  SELECT coalesce(nullif(region, ''), 'UNKNOWN_REGION') AS region,
         coalesce(nullif(product_id, ''), 'UNKNOWN_PRODUCT') AS product_id,
         product_name, units_sold, CASE WHEN isnan(total_revenue) OR isinf(total_revenue) THEN NULL ELSE CAST(CAST(total_revenue AS VARCHAR) AS DECIMAL(38, 18)) END AS total_revenue, rank
  FROM top5
), top_batch AS (
  SELECT region, product_id, product_name, units_sold, total_revenue, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY region, product_id
                                 ORDER BY rank ASC NULLS LAST, product_name DESC NULLS LAST,
                                          units_sold DESC NULLS LAST, total_revenue DESC NULLS LAST) AS keep
    FROM top_labelled) WHERE keep = 1
)
SELECT s.region, s.product_id, s.product_name, s.rank
FROM top_products_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM top_batch b WHERE b.region = s.region AND b.product_id = s.product_id)
