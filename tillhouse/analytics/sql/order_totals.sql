SELECT order_id, customer_id, min(order_date) AS order_date, count(*) AS n_lines,
    count(DISTINCT product_id) AS n_products, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    sum(amount)::DOUBLE AS revenue,
    (avg(sum(amount)) OVER (PARTITION BY customer_id))::DOUBLE AS customer_avg_order
FROM ({{dated_sales}})
WHERE order_id IS NOT NULL
GROUP BY order_id, customer_id
