opening AS (SELECT * FROM fact_sales),
batches AS (SELECT dense_rank() OVER (ORDER BY sys_imported_at) AS step, * FROM silver_sales),
merged AS MATERIALIZED ({{merge_states}}),
final AS (SELECT {{fact_columns}} FROM merged WHERE fate <> 'marker' AND step = (SELECT max(step) FROM merged))
