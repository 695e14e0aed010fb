WITH stored AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM fact_sales), effects AS (
    SELECT s.sys_imported_at AS batch_at, sale_year, sale_month,
        CASE
            WHEN count(*) > 1 THEN 'ambiguous'
            WHEN bool_or(f.sys_hash <> s.sys_hash) THEN 'changed'
            ELSE 'unchanged'
        END AS effect
    FROM stored f JOIN silver_sales s USING (order_id, customer_id, product_id)
    GROUP BY batch_at, sale_year, sale_month, id
    UNION ALL
    SELECT sys_imported_at, strftime(order_date, '%Y'), strftime(order_date, '%m'), 'insert'
    FROM silver_sales ANTI JOIN fact_sales USING (order_id, customer_id, product_id)
)
SELECT batch_at, sale_year, sale_month,
    count(*) FILTER (effect = 'insert') AS n_inserts,
    count(*) FILTER (effect = 'changed') AS n_changed,
    count(*) FILTER (effect = 'unchanged') AS n_unchanged,
    count(*) FILTER (effect = 'ambiguous') AS n_ambiguous,
    (
        SELECT count(*) FROM fact_sales f
        WHERE f.sale_year IS NOT DISTINCT FROM e.sale_year AND f.sale_month IS NOT DISTINCT FROM e.sale_month
    ) AS stored_rows
FROM effects e
GROUP BY batch_at, sale_year, sale_month
