SELECT sale_id, "Region" AS region FROM sale_rows_legacy
