WITH sold AS (
    SELECT lower(regexp_replace(item_name, '^\s+|\s+$', '', 'g')) AS item_name, count(*) AS row_count
    FROM (SELECT item_name FROM sale_rows_text UNION ALL SELECT item_name FROM sale_rows_legacy)
    WHERE item_name IS NOT NULL GROUP BY 1
), known AS (
    SELECT DISTINCT lower(regexp_replace(product_name, '^\s+|\s+$', '', 'g')) AS name
    FROM sale_rows WHERE product_name IS NOT NULL
), unknown AS (
    SELECT * FROM sold WHERE item_name NOT IN (SELECT name FROM known)
), near AS (
    SELECT item_name, name AS suggested_name, levenshtein(item_name, name) AS edits
    FROM unknown JOIN known ON abs(length(item_name) - length(name)) <= 2
         AND regexp_replace(item_name, '[^0-9]', '', 'g') = regexp_replace(name, '[^0-9]', '', 'g')
), best AS (
    SELECT * FROM near WHERE edits <= 2 QUALIFY edits = min(edits) OVER (PARTITION BY item_name)
)
SELECT item_name, suggested_name, edits, row_count FROM unknown LEFT JOIN best USING (item_name)
