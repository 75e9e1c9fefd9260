WITH priced AS (
    SELECT *, CASE WHEN quantity <> 0 AND NOT isnan(total_amount) THEN total_amount / quantity END AS unit_price
    FROM sale_rows
), moments AS (
    SELECT product_id, sold_at, max(unit_price) AS price
    FROM priced WHERE unit_price IS NOT NULL AND product_id IS NOT NULL AND sold_at IS NOT NULL
    GROUP BY ALL
), times AS (
    SELECT DISTINCT product_id, sold_at FROM priced WHERE product_id IS NOT NULL AND sold_at IS NOT NULL
), latest AS (
    SELECT t.product_id, t.sold_at, m.sold_at AS previous_sold_at, m.price AS previous_price
    FROM times t ASOF JOIN moments m ON t.product_id = m.product_id AND t.sold_at > m.sold_at
)
SELECT p.sale_id, p.product_id, p.sold_at, p.profit_margin, p.unit_price, l.previous_price, l.previous_sold_at
FROM priced p LEFT JOIN latest l ON p.product_id = l.product_id AND p.sold_at = l.sold_at
