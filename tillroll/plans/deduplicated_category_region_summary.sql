WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sale_id
      ORDER BY ingested_at DESC NULLS LAST, sold_at DESC NULLS LAST, category DESC NULLS LAST, region DESC NULLS LAST,
               product_id DESC NULLS LAST, product_name DESC NULLS LAST, total_amount DESC NULLS LAST,
               quantity DESC NULLS LAST, profit_margin DESC NULLS LAST) AS pick
    FROM sale_rows
  ) WHERE pick = 1
)
SELECT category, region, sum(total_amount) AS total_sales, avg(profit_margin) AS avg_profit_margin,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM latest
GROUP BY category, region
