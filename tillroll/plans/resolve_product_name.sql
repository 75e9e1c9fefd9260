SELECT sale_id, item_name AS product_name FROM sale_rows_text
