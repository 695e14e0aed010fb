-- One row per file: its cleaned names, and whether they collide or lack a sales field.
SELECT
    file_name,
    list(name ORDER BY place) AS names,
    list(lower(name) ORDER BY place) AS folded,
    bool_or(collides) AS collides,
    list_has_all(
        folded, ['order_id', 'customer_id', 'product_id', 'quantity', 'price', 'order_date']
    ) AS complete
FROM ({{header_columns}})
GROUP BY file_name
