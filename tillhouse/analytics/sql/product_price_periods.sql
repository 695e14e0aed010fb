WITH periods AS (
    SELECT product_id, price, min(order_date) AS valid_from, count(*) AS selling_days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date)
            - row_number() OVER (PARTITION BY product_id, price ORDER BY order_date) AS island
        FROM ({{day_prices}})
    )
    GROUP BY product_id, price, island
)
SELECT product_id, valid_from, lead(valid_from) OVER in_time AS valid_to, price,
    lag(price) OVER in_time AS previous_price, selling_days
FROM periods
WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from)
