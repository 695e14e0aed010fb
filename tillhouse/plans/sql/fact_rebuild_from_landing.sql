WITH opening AS (SELECT * FROM fact_sales WHERE false),
loads AS (
    SELECT row_number() OVER (ORDER BY arrived_at, file_name) AS step, file_name,
        arrived_at AS sys_imported_at
    FROM landing_files
),
{{file_merge_steps}}
SELECT * FROM final
