WITH {{silver_merge_steps}},
chosen AS (SELECT (max(step) + 1) // 2 AS step FROM merged)
SELECT (SELECT max(sys_imported_at) FROM batches JOIN chosen USING (step)) AS as_of, {{fact_columns}}
FROM merged JOIN chosen USING (step)
WHERE fate <> 'marker'
