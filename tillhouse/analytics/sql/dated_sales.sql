SELECT *, date_trunc('month', order_date)::DATE AS order_month, {{exact_amount}} AS amount
FROM fact_sales
