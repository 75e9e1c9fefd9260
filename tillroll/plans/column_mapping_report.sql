SELECT * FROM (VALUES
  ('sale_rows', 'category', 'category'), ('sale_rows', 'region', 'region'), ('sale_rows', 'product_id', 'product_id'),
  ('sale_rows', 'product_name', 'product_name'), ('sale_rows', 'total_amount', 'total_amount'),
  ('sale_rows', 'quantity', 'quantity'), ('sale_rows', 'profit_margin', 'profit_margin'),
  ('sale_rows_text', 'category', 'category'), ('sale_rows_text', 'region', 'sale_region'),
  ('sale_rows_text', 'product_id', 'sale_id'), ('sale_rows_text', 'product_name', 'item_name'),
  ('sale_rows_text', 'total_amount', 'sale_amount'), ('sale_rows_text', 'quantity', 'quantity_sold'),
  ('sale_rows_text', 'profit_margin', 'profit'),
  ('sale_rows_legacy', 'category', 'category'), ('sale_rows_legacy', 'region', 'Region'),
  ('sale_rows_legacy', 'product_id', 'sale_id'), ('sale_rows_legacy', 'product_name', 'item_name'),
  ('sale_rows_legacy', 'total_amount', 'sale_total'), ('sale_rows_legacy', 'quantity', 'qty'),
  ('sale_rows_legacy', 'profit_margin', 'margin')
) AS mapping(feed, canonical_column, source_column)
