SELECT product_id, count(*) AS n_lines, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    sum({{exact_amount}})::DOUBLE AS revenue, max(sys_imported_at) AS last_imported_at
FROM (
    SELECT * FROM silver_sales
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, customer_id, product_id
        ORDER BY sys_imported_at DESC, quantity DESC, total_price DESC
    ) = 1
)
GROUP BY product_id
