WITH months AS (
    SELECT product_id, order_month, sum(quantity)::BIGINT AS units, sum(amount) AS amount
    FROM ({{dated_sales}}) WHERE quantity > 0 AND isfinite(total_price) GROUP BY ALL
)
SELECT m.product_id, m.order_month, m.units, p.units AS previous_units,
    m.amount::DOUBLE AS revenue, p.amount::DOUBLE AS previous_revenue,
    ((m.units - p.units) * p.amount)::DOUBLE / p.units AS volume_effect,
    (m.amount * p.units - p.amount * m.units)::DOUBLE / p.units AS price_effect
FROM months m
JOIN months p ON p.product_id = m.product_id AND p.order_month = m.order_month - INTERVAL 1 MONTH
