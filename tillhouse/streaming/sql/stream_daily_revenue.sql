SELECT order_date,
    count(*) FILTER (NOT late) AS n_rows, sum(if(late, 0, amount))::DOUBLE AS revenue,
    count(*) FILTER (late) AS late_rows, sum(if(late, amount, 0))::DOUBLE AS late_revenue
FROM (
    SELECT order_date, {{exact_amount}} AS amount,
        coalesce(make_timestamp(epoch_us(sys_imported_at))::DATE - order_date > 7, false) AS late
    FROM silver_sales
)
GROUP BY order_date
