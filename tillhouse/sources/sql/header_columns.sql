-- One row per field of each file's header, with its cleaned name.
WITH fields AS (
    SELECT file_name, unnest(names) AS given, generate_subscripts(names, 1) - 1 AS place
    FROM (
        SELECT file_name, {{csv_fields}} AS names
        FROM (SELECT file_name, header_text AS line_text FROM landing_files)
    )
), named AS (
    SELECT file_name, place, regexp_replace(CASE
        WHEN given = '' THEN '_c' || place
        WHEN count(*) OVER (PARTITION BY file_name, lower(given)) > 1 THEN given || place
        ELSE given
    END, '[ ,;{}()\n\t=]', '', 'g') AS name
    FROM fields
)
SELECT *, count(*) OVER (PARTITION BY file_name, lower(name)) > 1 AS collides FROM named
