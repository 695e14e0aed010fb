WITH opening AS (SELECT * FROM fact_sales),
loads AS (SELECT run_id, step, file_name, started_at AS sys_imported_at FROM ({{run_files}})),
{{file_merge_steps}},
lines AS (SELECT step, count(*) AS n_lines, bool_or(far_off) AS far_off FROM typed_lines GROUP BY step),
effects AS (
    SELECT step, bool_or(rejected) AS rejected,
        count(*) FILTER (fate = 'inserted') AS inserted, count(*) FILTER (fate = 'matched') AS updated
    FROM merged GROUP BY step
)
SELECT
    run_id,
    file_name,
    CASE
        WHEN names IS NULL THEN 'missing_file'
        WHEN collides THEN 'name_collision'
        WHEN NOT complete THEN 'missing_column'
        WHEN far_off THEN 'bad_year'
        WHEN rejected THEN 'ambiguous_match'
        ELSE 'loaded'
    END AS outcome,
    if(NOT collides, coalesce(n_lines, 0), NULL) AS rows_read,
    coalesce(inserted, 0) AS rows_inserted,
    coalesce(updated, 0) AS rows_updated,
    (SELECT count(*) FROM fact_sales) + sum(rows_inserted) OVER (ORDER BY step)::BIGINT AS fact_rows
FROM loads
LEFT JOIN ({{file_headers}}) USING (file_name)
LEFT JOIN lines USING (step)
LEFT JOIN effects USING (step)
