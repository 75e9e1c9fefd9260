WITH sales AS (
    SELECT coalesce(nullif(category, ''), 'UNKNOWN_CATEGORY') AS category,
           coalesce(nullif(region, ''), 'UNKNOWN_REGION') AS region,
           coalesce(nullif(product_id, ''), 'UNKNOWN_PRODUCT') AS product_id,
           date_trunc('month', sold_at) AS sold_in,
           CASE WHEN isnan(total_amount) THEN 0 ELSE coalesce(total_amount, 0) END AS amount
    FROM sale_rows
), months AS (
    SELECT max(sold_in) AS this, max(sold_in) - INTERVAL 1 MONTH AS last FROM sales
), combined AS (
    SELECT category, region, product_id,
           coalesce(sum(amount) FILTER (sold_in = last), 0)::DOUBLE AS previous_sales,
           coalesce(sum(amount) FILTER (sold_in = this), 0)::DOUBLE AS current_sales
    FROM sales, months WHERE sold_in IN (this, last)
    GROUP BY CUBE (category, region, product_id)
)
SELECT *, current_sales - previous_sales AS sales_change FROM combined
WHERE abs(current_sales - previous_sales) >= 0.001 * (
    SELECT previous_sales FROM combined WHERE category IS NULL AND region IS NULL AND product_id IS NULL)
