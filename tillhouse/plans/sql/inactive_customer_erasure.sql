WITH inactive AS (
    SELECT customer_id AS erased_id FROM fact_sales GROUP BY customer_id
    HAVING max(coalesce(order_date, CAST(sys_imported_at AS DATE)))
        < (SELECT CAST(max(sys_imported_at) AS DATE) FROM fact_sales) - 365
), nameless AS (
    SELECT * REPLACE (CASE WHEN erased_id IS NULL THEN customer_id END AS customer_id)
    FROM fact_sales LEFT JOIN inactive ON customer_id = erased_id
)
SELECT * EXCLUDE (erased_id)
    REPLACE (CASE WHEN erased_id IS NULL THEN sys_hash ELSE {{sale_fingerprint}} END AS sys_hash)
FROM nameless
