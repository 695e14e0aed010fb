-- The whole table after each step of merging `batches` into `opening`, one batch at a time.
-- Each step also has one row with the fate 'marker', which says whether its batch was rejected.
WITH RECURSIVE states AS (
    SELECT
        0::BIGINT AS step, fate, false AS rejected,
        order_id, customer_id, product_id, quantity, price, total_price, order_date, sys_hash,
        sys_imported_at, sys_imported_from, sale_year, sale_month, sys_updated_at,
        quantity AS old_quantity, total_price AS old_total_price,
        order_date AS old_order_date, sys_hash AS old_hash
    FROM (SELECT 'kept' AS fate, * FROM opening UNION ALL BY NAME SELECT 'marker' AS fate)
    UNION ALL (
        WITH arriving AS (
            SELECT * FROM batches WHERE step = (SELECT max(step) + 1 FROM states)
        ), verdict AS (
            SELECT count(*) > 0 AS rejected
            FROM (
                SELECT order_id, customer_id, product_id FROM arriving GROUP BY ALL HAVING count(*) > 1
            ) JOIN states USING (order_id, customer_id, product_id)
        ), accepted AS (
            SELECT * FROM arriving WHERE NOT (SELECT rejected FROM verdict)
        )
        SELECT
            s.step + 1,
            CASE WHEN s.fate = 'marker' THEN 'marker' WHEN a.step IS NULL THEN 'kept' ELSE 'matched' END,
            (SELECT rejected FROM verdict),
            s.order_id, s.customer_id, s.product_id,
            if(a.step IS NULL, s.quantity, a.quantity),
            if(a.step IS NULL, s.price, a.price),
            if(a.step IS NULL, s.total_price, a.total_price),
            if(a.step IS NULL, s.order_date, a.order_date),
            if(a.step IS NULL, s.sys_hash, a.sys_hash),
            s.sys_imported_at, s.sys_imported_from, s.sale_year, s.sale_month,
            if(a.step IS NULL, s.sys_updated_at, a.sys_imported_at),
            s.quantity, s.total_price, s.order_date, s.sys_hash
        FROM states s LEFT JOIN accepted a USING (order_id, customer_id, product_id)
        WHERE s.step < (SELECT max(step) FROM batches)
        UNION ALL
        SELECT
            step, 'inserted', false,
            order_id, customer_id, product_id, quantity, price, total_price, order_date, sys_hash,
            sys_imported_at, sys_imported_from, strftime(order_date, '%Y'), strftime(order_date, '%m'),
            NULL, NULL, NULL, NULL, NULL
        FROM accepted ANTI JOIN states USING (order_id, customer_id, product_id)
    )
)
SELECT * FROM states
