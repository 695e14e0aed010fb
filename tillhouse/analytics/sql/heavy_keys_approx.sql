SELECT key_column, key_value, count(*) AS approx_rows, (SELECT count(*) FROM fact_sales) AS total_rows
FROM fact_sales UNPIVOT (key_value FOR key_column IN (customer_id, product_id))
GROUP BY key_column, key_value
HAVING count(*) * 100 >= (SELECT count(*) FROM fact_sales)
