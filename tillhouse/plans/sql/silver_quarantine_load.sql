WITH untyped AS (SELECT * FROM bronze_sales), judged AS (
    SELECT raw, concat_ws(',',
        if(order_id IS NULL, 'order_id', NULL),
        if(customer_id IS NULL, 'customer_id', NULL),
        if(product_id IS NULL, 'product_id', NULL),
        if(quantity IS NULL, 'quantity', NULL),
        if(isfinite(price), NULL, 'price'),
        if(order_date IS NULL OR far_off, 'order_date', NULL)
    ) AS bad_columns
    FROM ({{typed_rows}})
)
SELECT raw.*, bad_columns FROM judged WHERE bad_columns <> ''
