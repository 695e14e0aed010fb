SELECT batch_at, order_id, customer_id, product_id, batch_rows, stored_rows, distinct_hashes
FROM (
    SELECT sys_imported_at AS batch_at, order_id, customer_id, product_id, count(*) AS batch_rows,
        count(DISTINCT sys_hash) AS distinct_hashes
    FROM silver_sales GROUP BY ALL
) JOIN (
    SELECT order_id, customer_id, product_id, count(*) AS stored_rows FROM fact_sales GROUP BY ALL
) USING (order_id, customer_id, product_id)
WHERE batch_rows > 1
