SELECT r.order_id, r.customer_id, r.product_id, r.quantity, r.order_date,
    p.order_id AS purchase_order_id, p.order_date AS purchase_date, p.quantity AS purchase_quantity,
    (r.order_date - p.order_date)::INTEGER AS days_to_return
FROM (SELECT row_number() OVER () AS id, * FROM fact_sales WHERE quantity < 0) r
LEFT JOIN (SELECT * FROM fact_sales WHERE quantity > 0 AND order_id IS NOT NULL) p
    ON p.customer_id = r.customer_id AND p.product_id = r.product_id AND p.order_date <= r.order_date
QUALIFY row_number() OVER (PARTITION BY id ORDER BY p.order_date DESC, p.order_id DESC, p.quantity DESC) = 1
