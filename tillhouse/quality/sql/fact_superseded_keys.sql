WITH latest AS (
    SELECT order_id, product_id, customer_id AS new_customer_id, sys_imported_at AS corrected_at
    FROM fact_sales
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product_id ORDER BY sys_imported_at DESC, customer_id DESC
    ) = 1
)
SELECT order_id, product_id, customer_id AS old_customer_id, new_customer_id, corrected_at,
    count(*) AS stale_rows, coalesce(sum(quantity), 0)::BIGINT AS stale_quantity
FROM fact_sales JOIN latest USING (order_id, product_id)
WHERE customer_id IS DISTINCT FROM new_customer_id AND sys_imported_at < corrected_at
GROUP BY ALL
