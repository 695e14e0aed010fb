order_id, customer_id, product_id, quantity, price, total_price, order_date, sys_hash,
sys_imported_at, sys_imported_from, sale_year, sale_month, sys_updated_at
