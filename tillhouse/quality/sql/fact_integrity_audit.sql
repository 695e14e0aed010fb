SELECT order_id, customer_id, product_id, sys_hash,
    total_price IS DISTINCT FROM {{line_total}} AS bad_total,
    sys_hash IS DISTINCT FROM {{sale_fingerprint}} AS bad_hash,
    (sale_year IS DISTINCT FROM strftime(order_date, '%Y'))
        OR (sale_month IS DISTINCT FROM strftime(order_date, '%m')) AS misfiled
FROM fact_sales
WHERE bad_total OR bad_hash OR misfiled
