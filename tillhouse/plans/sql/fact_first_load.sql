SELECT *, strftime(order_date, '%Y') AS sale_year, strftime(order_date, '%m') AS sale_month,
    NULL::TIMESTAMPTZ AS sys_updated_at
FROM silver_sales
