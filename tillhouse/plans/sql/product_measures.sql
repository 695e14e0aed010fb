SELECT
    product_id,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS total_customers,
    sum(quantity)::BIGINT AS total_quantity,
    total_quantity / count(quantity) AS avg_quantity,
    sum(price) / count(price) AS avg_price,
    sum(total_price) / nullif(total_quantity, 0) AS avg_price_per_order,
    sum(total_price) AS total_revenue,
    total_revenue / count(total_price) AS avg_revenue_per_order,
    avg(total_price / quantity) FILTER (quantity <> 0) AS avg_revenue_per_unit
FROM sales
GROUP BY product_id
