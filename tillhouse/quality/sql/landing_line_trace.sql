WITH opening AS (SELECT * FROM fact_sales),
loads AS (SELECT run_id, step, file_name, started_at AS sys_imported_at FROM ({{run_files}})),
{{file_merge_steps}},
applied AS (
    SELECT raw.line_id, raw.run_id, step, order_id, customer_id, product_id
    FROM typed_lines
    WHERE step IN (SELECT step FROM batches) AND step NOT IN (SELECT step FROM merged WHERE rejected)
),
loaded AS (
    SELECT line_id, order_id, customer_id, product_id,
        count(*) AS times, max(step) AS last_step, arg_max(run_id, step) AS last_run_id
    FROM applied GROUP BY ALL
),
followed AS (
    SELECT *, (
        SELECT arg_min(run_id, step) FROM applied a
        WHERE step > last_step AND a.order_id = l.order_id AND a.customer_id = l.customer_id
            AND a.product_id = l.product_id
    ) AS overwritten_by
    FROM loaded l
)
SELECT
    line_id,
    file_name,
    CASE
        WHEN regexp_full_match(line_text, '[\s\v]*') THEN 'blank'
        WHEN file_name NOT IN (SELECT file_name FROM loads) THEN 'not_selected'
        WHEN times IS NULL THEN 'run_stopped'
        WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL THEN 'keyless'
        WHEN overwritten_by IS NOT NULL THEN 'overwritten'
        ELSE 'current'
    END AS fate,
    order_id, customer_id, product_id, coalesce(times, 0) AS times_loaded, last_run_id, overwritten_by
FROM landing_lines LEFT JOIN followed USING (line_id)
