SELECT *,
    ((SELECT make_timestamp(epoch_us(max(sys_imported_at)))::DATE FROM fact_sales) - order_date)::INTEGER
        AS age
FROM ({{dated_sales}})
