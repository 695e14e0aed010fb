WITH untyped AS (SELECT * FROM bronze_sales), cells AS (
    SELECT
        sys_imported_from,
        unnest(['order_id', 'customer_id', 'product_id', 'quantity', 'price', 'order_date']) AS column_name,
        unnest([raw.order_id, raw.customer_id, raw.product_id, raw.quantity, raw.price, raw.order_date])
            AS text,
        unnest([order_id IS NULL, customer_id IS NULL, product_id IS NULL, quantity IS NULL,
            price IS NULL, order_date IS NULL]) AS is_null,
        price, far_off
    FROM ({{typed_rows}})
), judged AS (
    SELECT *, NOT is_null AND CASE column_name
        WHEN 'price' THEN NOT isfinite(price)
        WHEN 'order_date' THEN far_off
            OR len(regexp_extract_all(regexp_replace(text, '[^0-9-]', '', 'g'), '\d+')) < 3
        ELSE regexp_matches(split_part(text, '.', 2), '[1-9]')
    END AS distorted
    FROM cells
)
SELECT sys_imported_from, column_name,
    count(*) FILTER (text IS NULL) AS n_missing,
    count(text) FILTER (is_null) AS n_lost,
    count(*) FILTER (distorted) AS n_distorted,
    count(*) FILTER (NOT is_null AND NOT distorted) AS n_good
FROM judged
GROUP BY ALL
