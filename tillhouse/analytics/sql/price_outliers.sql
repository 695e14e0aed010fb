WITH sales AS (SELECT * FROM ({{dated_sales}}) WHERE isfinite(price)), usual AS (
    SELECT product_id, order_month, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual_price,
        count(*) AS n_prices
    FROM sales WHERE price > 0 GROUP BY product_id, order_month
)
SELECT order_id, customer_id, product_id, order_date, price, usual_price, n_prices,
    if(price > usual_price, 'high', 'low') AS finding
FROM sales JOIN usual USING (product_id, order_month)
WHERE n_prices >= 5 AND price NOT BETWEEN usual_price / 4 AND usual_price * 4
