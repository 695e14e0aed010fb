WITH untyped AS (
    SELECT *, arrived_at AS sys_imported_at, 'landing/' || file_name AS sys_imported_from
    FROM ({{landing_rows}}) JOIN landing_files USING (file_name)
    WHERE complete
)
SELECT * EXCLUDE (raw, far_off) FROM ({{typed_rows}})
