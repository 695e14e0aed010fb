WITH winners AS (
    SELECT * FROM silver_sales
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, customer_id, product_id
        ORDER BY sys_imported_at DESC, sys_hash DESC, quantity DESC, price DESC, total_price DESC,
            order_date DESC, sys_imported_from DESC
    ) = 1
)
SELECT f.* REPLACE (
    if(f.sys_hash <> w.sys_hash, w.quantity, f.quantity) AS quantity,
    if(f.sys_hash <> w.sys_hash, w.price, f.price) AS price,
    if(f.sys_hash <> w.sys_hash, w.total_price, f.total_price) AS total_price,
    if(f.sys_hash <> w.sys_hash, w.order_date, f.order_date) AS order_date,
    if(f.sys_hash <> w.sys_hash, w.sys_hash, f.sys_hash) AS sys_hash,
    if(f.sys_hash <> w.sys_hash, w.sys_imported_at, f.sys_updated_at) AS sys_updated_at
)
FROM fact_sales f LEFT JOIN winners w USING (order_id, customer_id, product_id)
UNION ALL
SELECT *, strftime(order_date, '%Y'), strftime(order_date, '%m'), NULL
FROM winners ANTI JOIN fact_sales USING (order_id, customer_id, product_id)
