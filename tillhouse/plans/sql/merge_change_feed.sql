WITH {{silver_merge_steps}}
SELECT
    if(fate = 'inserted', sys_imported_at, sys_updated_at) AS batch_at,
    CASE WHEN fate = 'inserted' THEN 'insert' WHEN old_hash = sys_hash THEN 'unchanged' ELSE 'update' END
        AS change_type,
    order_id, customer_id, product_id,
    old_quantity, quantity AS new_quantity,
    old_total_price, total_price AS new_total_price,
    old_order_date, order_date AS new_order_date
FROM merged
WHERE fate IN ('inserted', 'matched')
