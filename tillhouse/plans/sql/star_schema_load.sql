WITH {{silver_merge_steps}},
customers AS (
    SELECT customer_id, row_number() OVER (ORDER BY min((step, sys_imported_at)), customer_id) AS key
    FROM merged WHERE customer_id IS NOT NULL GROUP BY customer_id
),
products AS (
    SELECT product_id, row_number() OVER (ORDER BY min((step, sys_imported_at)), product_id) AS key
    FROM merged WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT
    order_id,
    coalesce(customers.key, 0) AS customer_key,
    coalesce(products.key, 0) AS product_key,
    coalesce(year(order_date) * 10000 + month(order_date) * 100 + day(order_date), 0) AS date_key,
    customer_id, product_id, order_date, quantity, price, total_price
FROM final LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
