SELECT order_id, customer_id, s.product_id, quantity, s.order_date,
    p.order_date AS price_date, p.price AS filled_price
FROM (SELECT row_number() OVER () AS id, * FROM fact_sales WHERE price IS NULL OR NOT isfinite(price)) s
LEFT JOIN ({{day_prices}}) p ON p.product_id = s.product_id AND p.order_date <= s.order_date
QUALIFY row_number() OVER (PARTITION BY id ORDER BY p.order_date DESC) = 1
