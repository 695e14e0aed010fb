SELECT run_id, order_id, customer_id, product_id, quantity, price, order_date,
    array_to_string(names, ',') AS column_names,
    started_at AS sys_imported_at, 'landing/' || file_name AS sys_imported_from
FROM ({{run_files}}) JOIN ({{landing_rows}}) USING (file_name)
