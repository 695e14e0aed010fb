SELECT product_id, order_date, price
FROM fact_sales
WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND isfinite(price) AND price > 0
GROUP BY product_id, order_date, price
QUALIFY row_number() OVER (PARTITION BY product_id, order_date ORDER BY count(*) DESC, price) = 1
