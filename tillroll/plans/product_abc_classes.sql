WITH totals AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_sold FROM sale_rows WHERE product_id IS NOT NULL GROUP BY product_id
), placed AS (
  SELECT *, row_number() OVER by_units AS position,
         CAST(sum(greatest(coalesce(units_sold, 0), 0)) OVER by_units AS BIGINT) AS cumulative_units,
         sum(greatest(coalesce(units_sold, 0), 0)) OVER () AS all_units
  FROM totals
  WINDOW by_units AS (ORDER BY units_sold DESC NULLS LAST, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT product_id, units_sold, position, cumulative_units,
       CASE WHEN units_sold IS NULL OR units_sold <= 0 THEN 'C'
            WHEN (cumulative_units - units_sold) * 100 < all_units * 80 THEN 'A'
            WHEN (cumulative_units - units_sold) * 100 < all_units * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM placed
