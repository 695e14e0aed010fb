WITH months AS (
    SELECT order_month, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
        count(DISTINCT customer_id) AS n_customers, sum(amount) AS amount
    FROM ({{dated_sales}}) WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT m.order_month, m.n_rows, m.n_orders, m.n_customers, m.amount::DOUBLE AS revenue,
    (sum(m.amount) OVER (PARTITION BY year(m.order_month) ORDER BY m.order_month))::DOUBLE AS revenue_ytd,
    if(a.amount > 0, (m.amount - a.amount)::DOUBLE / a.amount::DOUBLE, NULL) AS month_growth,
    if(b.amount > 0, (m.amount - b.amount)::DOUBLE / b.amount::DOUBLE, NULL) AS year_growth
FROM months m
LEFT JOIN months a ON a.order_month = m.order_month - INTERVAL 1 MONTH
LEFT JOIN months b ON b.order_month = m.order_month - INTERVAL 12 MONTH
