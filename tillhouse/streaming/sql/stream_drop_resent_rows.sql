SELECT order_id, customer_id, product_id, quantity, price, total_price, order_date,
    min(sys_imported_at) AS first_seen_at
FROM silver_sales
GROUP BY ALL
