WITH timed AS (
  SELECT region, sold_at,
         (epoch(ingested_at) - epoch(sold_at)) / 3600.0 AS delay_hours
  FROM sale_rows
)
SELECT region,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE sold_at IS NULL) AS BIGINT) AS rows_without_sale_time,
       CAST(count(*) FILTER (WHERE sold_at IS NOT NULL AND delay_hours > 24.0) AS BIGINT) AS late_rows,
       count(*) FILTER (WHERE sold_at IS NOT NULL AND delay_hours > 24.0)
         / greatest(count(*) FILTER (WHERE sold_at IS NOT NULL), 1) AS late_share,
       max(delay_hours) AS max_delay_hours
FROM timed
GROUP BY region
