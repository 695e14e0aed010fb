SELECT
    file_name, arrived_at, coalesce(lines, 0) AS n_lines, coalesce(runs, 0) AS n_runs, first_run_at,
    CASE
        WHEN arrived_at IS NULL THEN 'missing'
        WHEN runs IS NULL THEN 'never_loaded'
        WHEN arrived_at > first_run_at THEN 'late'
        WHEN runs > 1 THEN 'reloaded'
        WHEN lines IS NULL THEN 'empty'
        ELSE 'ok'
    END AS finding
FROM landing_files
FULL JOIN (SELECT file_name, count(*) AS lines FROM landing_lines GROUP BY ALL) USING (file_name)
FULL JOIN (
    SELECT file_name, count(*) AS runs, min(started_at) AS first_run_at FROM ({{run_files}}) GROUP BY ALL
) USING (file_name)
