SELECT customer_id, count(*) AS buying_days, max(order_date) AS last_day,
    median(gap::DOUBLE) AS median_gap, max(gap)::INTEGER AS max_gap, min(age) > 2 * median_gap AS overdue
FROM (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date, age FROM ({{purchases}}))
)
GROUP BY customer_id
