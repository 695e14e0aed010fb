WITH {{silver_merge_steps}}
SELECT {{fact_columns}}
FROM merged
WHERE fate <> 'marker' AND step = (SELECT greatest(max(step) - 1, 0) FROM merged WHERE NOT rejected)
