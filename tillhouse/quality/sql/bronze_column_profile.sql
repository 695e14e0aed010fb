WITH counts AS (
    SELECT sys_imported_from, column_name, value, count(*) AS n
    FROM bronze_sales UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (order_id, customer_id, product_id, quantity, price, order_date)
    )
    GROUP BY ALL
)
SELECT
    sys_imported_from, column_name,
    sum(n)::BIGINT AS n_rows,
    sum(if(value IS NULL, n, 0))::BIGINT AS n_null,
    count(value) AS n_distinct,
    sum(if(value <> trim(value, ' ' || chr(9)), n, 0))::BIGINT AS n_padded,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(if(value IS NULL, 0, n)) AS top_count
FROM counts
GROUP BY ALL
