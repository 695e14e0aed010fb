WITH days AS (
    SELECT product_id, order_date, coalesce(sum(quantity), 0)::BIGINT AS units, sum(amount) AS amount
    FROM ({{dated_sales}}) WHERE product_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)
SELECT product_id, order_date, units, amount::DOUBLE AS revenue,
    (sum(units) OVER one_week)::BIGINT AS units_7d, (sum(amount) OVER one_week)::DOUBLE AS revenue_7d,
    (sum(units) OVER four_weeks)::BIGINT AS units_28d, (sum(amount) OVER four_weeks)::DOUBLE AS revenue_28d,
    (sum(units) OVER (PARTITION BY product_id ORDER BY order_date))::BIGINT AS units_to_date
FROM days
WINDOW one_week AS (PARTITION BY product_id ORDER BY order_date RANGE INTERVAL 6 DAY PRECEDING),
    four_weeks AS (PARTITION BY product_id ORDER BY order_date RANGE INTERVAL 27 DAY PRECEDING)
