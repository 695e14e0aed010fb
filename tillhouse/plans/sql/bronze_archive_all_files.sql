SELECT file_name, order_id, customer_id, product_id, quantity, price, order_date,
    nullif(array_to_string([
        names[i] || '=' || nullif(fields[i], '') FOR i IN generate_series(1, len(names))
        IF folded[i] NOT IN ('order_id', 'customer_id', 'product_id', 'quantity', 'price', 'order_date')
    ], '|'), '') AS extra_fields
FROM ({{landing_rows}})
