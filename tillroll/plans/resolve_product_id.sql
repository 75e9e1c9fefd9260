SELECT sale_id, sale_id AS product_id FROM sale_rows_text
