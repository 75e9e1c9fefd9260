WITH found AS (
  SELECT DISTINCT sale_id, unnest(['sale_amount', 'quantity_sold', 'profit']) AS column_name,
         unnest([sale_amount, quantity_sold, profit]) AS value
  FROM sale_rows_text
), bare AS (
  SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS inner_text, regexp_replace(value, '[$\s]', '', 'g') AS text FROM found
), numbers AS (
  SELECT sale_id, column_name,
         CASE WHEN lower(inner_text) IN ('nan', '+nan', '-nan') AND column_name <> 'quantity_sold' THEN 'NaN'::DOUBLE
              WHEN regexp_full_match(text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(text AS DOUBLE)
              WHEN regexp_full_match(text, '[+-]?[0-9]+,[0-9]{2}') THEN TRY_CAST(replace(text, ',', '.') AS DOUBLE)
              WHEN regexp_full_match(text, '[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?') THEN TRY_CAST(replace(text, ',', '') AS DOUBLE) END AS number
  FROM bare
), repaired AS (
  SELECT sale_id, any_value(number) FILTER (column_name = 'sale_amount') AS amount,
         any_value(number) FILTER (column_name = 'quantity_sold') AS quantity, any_value(number) FILTER (column_name = 'profit') AS profit
  FROM numbers GROUP BY sale_id
), codes AS (
  SELECT lower(regexp_replace(product_name, '^\s+|\s+$', '', 'g')) AS name, min(product_id) AS product_id
  FROM sale_rows WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT product_id) = 1
), stacked AS (
  SELECT 'sale_rows' AS feed, sale_id::VARCHAR AS sale_id, sold_at::DATE AS sold_on, category, region, product_id, product_name,
         total_amount, quantity, profit_margin, ingested_at
  FROM sale_rows
  UNION ALL
  SELECT DISTINCT 'sale_rows_text', sale_id, NULL, category, sale_region, c.product_id, item_name, r.amount, trunc(r.quantity)::BIGINT,
         r.profit * 100 / CASE WHEN r.amount = 0 THEN 1 ELSE r.amount END, NULL
  FROM sale_rows_text t JOIN repaired r USING (sale_id) LEFT JOIN codes c ON lower(regexp_replace(item_name, '^\s+|\s+$', '', 'g')) = c.name
  UNION ALL
  SELECT DISTINCT 'sale_rows_legacy', sale_id::VARCHAR, sold_on, category, "Region", c.product_id, item_name, sale_total, qty, margin * 100, NULL
  FROM sale_rows_legacy LEFT JOIN codes c ON lower(regexp_replace(item_name, '^\s+|\s+$', '', 'g')) = c.name
), clean AS (
  SELECT feed, sale_id, sold_on, nullif(lower(regexp_replace(category, '^\s+|\s+$', '', 'g')), '') AS category,
         nullif(lower(regexp_replace(region, '^\s+|\s+$', '', 'g')), '') AS region, product_id, product_name,
         CASE WHEN NOT isnan(total_amount) THEN total_amount END AS total_amount, quantity,
         CASE WHEN NOT isnan(profit_margin) THEN profit_margin END AS profit_margin, ingested_at
  FROM stacked
)
SELECT * EXCLUDE (ingested_at) FROM clean
QUALIFY row_number() OVER (
  PARTITION BY feed, sale_id ORDER BY ingested_at DESC, sold_on NULLS LAST, category NULLS LAST, region NULLS LAST, product_id NULLS LAST,
  product_name NULLS LAST, total_amount NULLS LAST, quantity NULLS LAST, profit_margin NULLS LAST) = 1
