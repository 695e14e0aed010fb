WITH active AS (
    SELECT DISTINCT customer_id, order_month,
        order_month = min(order_month) OVER (PARTITION BY customer_id) AS is_new
    FROM ({{purchases}})
), carried AS (
    SELECT customer_id, (order_month + INTERVAL 1 MONTH)::DATE AS order_month, true AS was_active FROM active
)
SELECT order_month,
    count(is_new) AS active_customers,
    count(*) FILTER (is_new) AS new_customers,
    count(is_new) FILTER (was_active) AS retained_customers,
    count(*) FILTER (NOT is_new AND was_active IS NULL) AS returning_customers,
    count(*) FILTER (is_new IS NULL) AS lost_customers
FROM active FULL JOIN carried USING (customer_id, order_month)
WHERE order_month < (SELECT make_timestamp(epoch_us(max(sys_imported_at)))::DATE FROM fact_sales)
GROUP BY order_month
