SELECT customer_id, min(age) AS recency_days, count(DISTINCT order_id) AS n_orders,
    sum(amount)::DOUBLE AS revenue,
    (1 + 5 * (rank() OVER (ORDER BY min(age) DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY sum(amount)) - 1) // count(*) OVER ())::INTEGER AS revenue_score
FROM ({{purchases}})
GROUP BY customer_id
