WITH observations AS (
    SELECT * FROM (
        SELECT *, coalesce(sys_updated_at, sys_imported_at) AS valid_from FROM fact_sales
        UNION ALL BY NAME
        SELECT *, sys_imported_at AS valid_from FROM silver_sales
    )
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, customer_id, product_id, valid_from
        ORDER BY sys_hash DESC, quantity DESC, price DESC, total_price DESC, order_date DESC
    ) = 1
), starts AS (
    SELECT * FROM observations
    QUALIFY sys_hash IS DISTINCT FROM
        lag(sys_hash) OVER (PARTITION BY order_id, customer_id, product_id ORDER BY valid_from)
)
SELECT order_id, customer_id, product_id, (row_number() OVER line)::INTEGER AS version_no,
    quantity, price, total_price, order_date, sys_hash, valid_from, lead(valid_from) OVER line AS valid_to
FROM starts
WINDOW line AS (PARTITION BY order_id, customer_id, product_id ORDER BY valid_from)
