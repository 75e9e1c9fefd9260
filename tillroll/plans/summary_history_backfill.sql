WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(ingested_at)), date_trunc('month', max(ingested_at)), INTERVAL 1 MONTH)) AS DATE) AS as_of_month
  FROM sale_rows
)
SELECT as_of_month, category, region, sum(total_amount) AS total_sales, avg(profit_margin) AS avg_profit_margin,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM months JOIN sale_rows ON ingested_at < as_of_month + INTERVAL 1 MONTH
GROUP BY as_of_month, category, region
