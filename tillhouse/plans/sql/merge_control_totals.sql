SELECT sys_imported_at AS batch_at,
    CASE
        WHEN rejected THEN 'rejected'
        WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL THEN 'inserted_without_key'
        WHEN held THEN 'matched'
        ELSE 'inserted'
    END AS fate,
    count(*) AS n_rows, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    sum({{exact_amount}})::DOUBLE AS revenue
FROM (
    WITH {{silver_merge_steps}}
    SELECT * FROM batches
    JOIN (SELECT step, rejected FROM merged WHERE fate = 'marker') USING (step)
    LEFT JOIN (
        SELECT DISTINCT step, order_id, customer_id, product_id, true AS held FROM merged WHERE fate = 'matched'
    ) USING (step, order_id, customer_id, product_id)
)
GROUP BY ALL
