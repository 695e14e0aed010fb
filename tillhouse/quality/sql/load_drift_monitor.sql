WITH loads AS (
    SELECT make_timestamp(epoch_us(sys_imported_at))::DATE AS load_day, count(*) AS n,
        count(*) FILTER (order_id IS NULL OR customer_id IS NULL OR product_id IS NULL
            OR quantity IS NULL OR price IS NULL OR order_date IS NULL) AS incomplete
    FROM fact_sales GROUP BY ALL
), days AS (
    SELECT load_day, coalesce(n, 0) AS n_rows, coalesce(incomplete, 0) AS n_incomplete,
        (count(n) OVER baseline)::INTEGER AS base_days,
        coalesce(sum(n) OVER baseline, 0)::BIGINT AS base_rows,
        coalesce(sum(incomplete) OVER baseline, 0)::BIGINT AS base_incomplete
    FROM (
        SELECT unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::DATE AS load_day
        FROM loads
    ) LEFT JOIN loads USING (load_day)
    WINDOW baseline AS (ORDER BY load_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE
    WHEN n_rows = 0 THEN 'no_load'
    WHEN base_days < 7 THEN 'no_baseline'
    WHEN n_incomplete * base_rows > 3 * base_incomplete * n_rows THEN 'incomplete'
    WHEN n_rows * base_days > 2 * base_rows THEN 'high_volume'
    WHEN 2 * n_rows * base_days < base_rows THEN 'low_volume'
    ELSE 'ok'
END AS alert
FROM days
