SELECT sale_id, ingested_at, CAST(count(*) AS BIGINT) AS copies
FROM sale_rows
GROUP BY sale_id, sold_at, ingested_at, category, region, product_id, product_name, total_amount, quantity, profit_margin
HAVING count(*) >= 2
