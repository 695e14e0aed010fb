SELECT * REPLACE (strftime(order_date, '%Y') AS sale_year, strftime(order_date, '%m') AS sale_month)
FROM fact_sales
