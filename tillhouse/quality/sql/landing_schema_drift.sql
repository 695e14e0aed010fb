WITH expected AS (
    SELECT unnest(['order_id', 'customer_id', 'product_id', 'quantity', 'price', 'order_date']) AS name
), lines AS (
    SELECT file_name, {{csv_fields}} AS fields
    FROM landing_lines WHERE NOT regexp_full_match(line_text, '[\s\v]*')
), present AS (
    SELECT file_name, place, name, collides, count(nullif(fields[place + 1], '')) AS filled_cells
    FROM ({{header_columns}}) LEFT JOIN lines USING (file_name)
    GROUP BY ALL
)
SELECT file_name, place::INTEGER AS column_position, name AS column_name,
    CASE WHEN collides THEN 'collision' WHEN lower(name) IN (FROM expected) THEN 'expected' ELSE 'extra' END
        AS finding,
    filled_cells
FROM present
UNION ALL
SELECT file_name, NULL, name, 'missing', NULL
FROM ({{file_headers}}) JOIN expected ON NOT list_contains(folded, name)
