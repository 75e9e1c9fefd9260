WITH text_trimmed AS (
  SELECT *,
         regexp_replace(sale_amount, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g') AS amount_text,
         regexp_replace(quantity_sold, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g') AS quantity_text,
         regexp_replace(profit, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g') AS profit_text
  FROM sale_rows_text
), text_parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                OR regexp_full_match(lower(amount_text), '[+-]?(nan|inf|infinity)')
              THEN TRY_CAST(amount_text AS DOUBLE) END AS amount_value,
         CASE WHEN regexp_full_match(quantity_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(regexp_replace(quantity_text, '^([+-]?)([0-9]*)(\.[0-9]*)?$', '\10\2') AS BIGINT) END AS quantity_value,
         CASE WHEN regexp_full_match(profit_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                OR regexp_full_match(lower(profit_text), '[+-]?(nan|inf|infinity)')
              THEN TRY_CAST(profit_text AS DOUBLE) END AS profit_value
  FROM text_trimmed
), text_sales AS (
  SELECT category, sale_region AS region, sale_id AS product_id, item_name AS product_name,
         amount_value AS total_amount, quantity_value AS quantity,
         profit_value * 100 / CASE WHEN amount_value = 0 THEN 1.0 ELSE amount_value END AS profit_margin,
         sale_id, source_file
  FROM text_parsed
)
SELECT 'sale_rows' AS feed, 'total_amount' AS canonical_column, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS bad_values FROM sale_rows
UNION ALL SELECT 'sale_rows', 'quantity', count(*), count(*) FILTER (WHERE quantity IS NULL), 0 FROM sale_rows
UNION ALL SELECT 'sale_rows', 'profit_margin', count(*), count(*) FILTER (WHERE profit_margin IS NULL), 0 FROM sale_rows
UNION ALL SELECT 'sale_rows_text', 'total_amount', count(*), count(*) FILTER (WHERE sale_amount IS NULL),
       count(*) FILTER (WHERE sale_amount IS NOT NULL AND amount_value IS NULL) FROM text_parsed
UNION ALL SELECT 'sale_rows_text', 'quantity', count(*), count(*) FILTER (WHERE quantity_sold IS NULL),
       count(*) FILTER (WHERE quantity_sold IS NOT NULL AND quantity_value IS NULL) FROM text_parsed
UNION ALL SELECT 'sale_rows_text', 'profit_margin', count(*), count(*) FILTER (WHERE profit IS NULL),
       count(*) FILTER (WHERE profit IS NOT NULL AND (profit_value IS NULL OR amount_value IS NULL)) FROM text_parsed
UNION ALL SELECT 'sale_rows_legacy', 'total_amount', count(*), count(*) FILTER (WHERE sale_total IS NULL), 0 FROM sale_rows_legacy
UNION ALL SELECT 'sale_rows_legacy', 'quantity', count(*), count(*) FILTER (WHERE qty IS NULL), 0 FROM sale_rows_legacy
UNION ALL SELECT 'sale_rows_legacy', 'profit_margin', count(*), count(*) FILTER (WHERE margin IS NULL), 0 FROM sale_rows_legacy
