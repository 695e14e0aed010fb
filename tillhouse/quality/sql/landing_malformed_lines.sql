WITH headers AS (
    SELECT file_name, line_text AS header_text, len({{csv_fields}})::INTEGER AS expected_fields
    FROM (SELECT file_name, header_text AS line_text FROM landing_files)
), lines AS (
    SELECT *, if(regexp_full_match(line_text, '[\s\v]*'), 0, len({{csv_fields}}))::INTEGER AS n_fields
    FROM landing_lines
)
SELECT line_id, file_name, line_text,
    CASE
        WHEN header_text IS NULL THEN 'unknown_file'
        WHEN n_fields = 0 THEN 'blank'
        WHEN line_text = header_text THEN 'repeated_header'
        WHEN n_fields < expected_fields THEN 'too_few_fields'
        WHEN n_fields > expected_fields THEN 'too_many_fields'
    END AS problem,
    n_fields, expected_fields
FROM lines LEFT JOIN headers USING (file_name)
WHERE problem IS NOT NULL
