-- One row per data line of each file whose names do not collide, with its fields by name.
SELECT
    line_id, file_name, names, folded, complete, fields,
    nullif(fields[list_position(folded, 'order_id')], '') AS order_id,
    nullif(fields[list_position(folded, 'customer_id')], '') AS customer_id,
    nullif(fields[list_position(folded, 'product_id')], '') AS product_id,
    nullif(fields[list_position(folded, 'quantity')], '') AS quantity,
    nullif(fields[list_position(folded, 'price')], '') AS price,
    nullif(fields[list_position(folded, 'order_date')], '') AS order_date
FROM (
    SELECT line_id, file_name, {{csv_fields}} AS fields
    FROM landing_lines
    WHERE NOT regexp_full_match(line_text, '[\s\v]*')
) JOIN ({{file_headers}}) USING (file_name)
WHERE NOT collides
