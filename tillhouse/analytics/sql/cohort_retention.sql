WITH bought AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month FROM ({{purchases}})
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    sum(amount)::DOUBLE AS revenue
FROM bought JOIN (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY ALL
) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
