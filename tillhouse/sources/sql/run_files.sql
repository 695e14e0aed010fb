-- The runs in order, each with the file it selects.
SELECT
    run_id,
    started_at,
    row_number() OVER (ORDER BY started_at, run_id) AS step,
    coalesce(
        nullif(file_param, ''),
        strftime(make_timestamp(epoch_us(interval_end)), 'sales_data_%Y%m%d.csv')
    ) AS file_name
FROM load_runs
