SELECT *, count(*) OVER sale AS copies
FROM fact_sales
WINDOW sale AS (PARTITION BY order_id, customer_id, product_id, quantity, price, total_price, order_date)
QUALIFY row_number() OVER (
    sale ORDER BY sys_imported_at, sys_hash, sys_imported_from, sale_year NULLS FIRST,
        sale_month NULLS FIRST, sys_updated_at NULLS FIRST
) = 1
