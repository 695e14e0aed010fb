WITH ranked AS (
    SELECT order_month, product_id, sum(amount)::DOUBLE AS revenue,
        (row_number() OVER (PARTITION BY order_month ORDER BY sum(amount) DESC, product_id))::INTEGER AS rank,
        (sum(sum(amount)) OVER (PARTITION BY order_month))::DOUBLE AS total
    FROM ({{dated_sales}})
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY order_month, product_id
)
SELECT m.order_month, m.rank AS revenue_rank, m.product_id, m.revenue,
    if(m.total > 0, m.revenue / m.total, NULL) AS revenue_share, p.rank AS previous_rank
FROM ranked m
LEFT JOIN ranked p ON p.product_id = m.product_id AND p.order_month = m.order_month - INTERVAL 1 MONTH
WHERE m.rank <= 10
