untyped AS (
    SELECT *, 'landing/' || file_name AS sys_imported_from
    FROM loads JOIN ({{landing_rows}}) USING (file_name)
),
typed_lines AS MATERIALIZED (SELECT raw.step AS step, * FROM ({{typed_rows}})),
batches AS MATERIALIZED (
    SELECT * EXCLUDE (raw) REPLACE (try_cast(order_date AS DATE) AS order_date)
    FROM typed_lines
    WHERE raw.complete AND step NOT IN (SELECT step FROM typed_lines WHERE far_off)
),
merged AS MATERIALIZED ({{merge_states}}),
final AS (SELECT {{fact_columns}} FROM merged WHERE fate <> 'marker' AND step = (SELECT max(step) FROM merged))
