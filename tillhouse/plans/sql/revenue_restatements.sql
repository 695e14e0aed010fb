WITH {{silver_merge_steps}},
months AS (
    SELECT step, date_trunc('month', order_date)::DATE AS month, count(*) AS n, sum({{exact_amount}}) AS revenue
    FROM merged WHERE fate <> 'marker' GROUP BY ALL
), touched AS (
    SELECT step, date_trunc('month', order_date)::DATE AS order_month
    FROM merged WHERE fate IN ('inserted', 'matched')
    UNION
    SELECT step, date_trunc('month', old_order_date)::DATE FROM merged WHERE fate = 'matched'
)
SELECT
    batch_at, order_month,
    coalesce(was.n, 0) AS rows_before, coalesce(now.n, 0) AS rows_after,
    coalesce(was.revenue, 0)::DOUBLE AS revenue_before, coalesce(now.revenue, 0)::DOUBLE AS revenue_after
FROM touched
JOIN (SELECT DISTINCT step, sys_imported_at AS batch_at FROM batches) USING (step)
LEFT JOIN months was ON was.step = touched.step - 1 AND was.month IS NOT DISTINCT FROM order_month
LEFT JOIN months now ON now.step = touched.step AND now.month IS NOT DISTINCT FROM order_month
