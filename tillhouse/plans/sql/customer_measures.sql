SELECT
    customer_id,
    count(DISTINCT order_id) AS total_orders,
    sum(price) / count(price) AS avg_price,
    sum(quantity)::BIGINT AS total_quantity,
    sum(total_price) AS revenue,
    total_quantity / nullif(total_orders, 0) AS avg_items_per_order,
    revenue / count(total_price) AS avg_price_per_order,
    avg(total_price / quantity) FILTER (quantity <> 0) AS avg_price_per_product
FROM sales
GROUP BY customer_id
