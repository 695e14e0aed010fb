SELECT order_id, customer_id, product_id, price, sys_imported_at, usual_price,
    CASE
        WHEN NOT isfinite(price) THEN 'not_finite'
        WHEN usual_price IS NULL THEN 'no_history'
        WHEN price > usual_price * 4 THEN 'high'
        WHEN price < usual_price / 4 THEN 'low'
    END AS alert
FROM silver_sales LEFT JOIN (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual_price
    FROM fact_sales WHERE isfinite(price) AND price > 0 GROUP BY product_id
) USING (product_id)
WHERE product_id IS NOT NULL AND price IS NOT NULL AND alert IS NOT NULL
