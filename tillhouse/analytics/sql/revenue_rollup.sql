SELECT
    CASE grouping(order_year, month_no, product_id)
        WHEN 0 THEN 'product' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all'
    END AS grain,
    order_year, month_no, product_id, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
    count(DISTINCT customer_id) AS n_customers, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM (
    SELECT *, year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS month_no
    FROM ({{dated_sales}})
)
GROUP BY ROLLUP (order_year, month_no, product_id)
