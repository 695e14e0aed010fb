WITH loaded AS (
    SELECT *, make_timestamp(epoch_us(sys_imported_at))::DATE AS load_day,
        date_trunc('month', load_day)::DATE AS import_month, (load_day - order_date)::INTEGER AS lag
    FROM fact_sales
), months AS (
    SELECT import_month, count(*) AS n_rows,
        count(*) FILTER (order_date IS NULL) AS n_undated,
        count(*) FILTER (lag < 0) AS n_future,
        count(*) FILTER (order_date < import_month) AS n_earlier_month,
        count(sys_updated_at) AS n_updated,
        list(lag ORDER BY lag) FILTER (lag >= 0) AS lags
    FROM loaded GROUP BY import_month
)
SELECT * EXCLUDE (lags),
    lags[(len(lags) * 50 + 99) // 100] AS lag_p50,
    lags[(len(lags) * 95 + 99) // 100] AS lag_p95,
    lags[(len(lags) * 99 + 99) // 100] AS lag_p99,
    lags[-1] AS lag_max
FROM months
