WITH versions AS (
  SELECT sale_id, count(*) AS n, min(ingested_at) AS first_at, max(ingested_at) AS last_at
  FROM sale_rows
  GROUP BY sale_id, sold_at, ingested_at, category, region, product_id, product_name, total_amount, quantity, profit_margin
)
SELECT sale_id, CAST(count(*) AS BIGINT) AS versions, CAST(sum(n) AS BIGINT) AS deliveries,
       min(first_at) AS first_ingested_at, max(last_at) AS last_ingested_at
FROM versions
GROUP BY sale_id
HAVING count(*) >= 2
