-- The rows of `untyped` as silver types them, with the date as text and the source row as `raw`.
WITH parts AS (
    SELECT
        untyped AS raw,
        list_transform([order_id, customer_id, product_id, quantity], lambda text: if(
            regexp_full_match(text, '[\s\v]*[+-]?(\d+|\d*\.\d*)[\s\v]*'),
            regexp_extract(text, '-') || '0' || regexp_extract(text, '^[^\d.]*(\d*)', 1),
            NULL
        )) AS wholes,
        regexp_extract(
            lower(price), '^[\s\v]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?[df]?|nan|inf|infinity))[\s\v]*$', 1
        ) AS number,
        regexp_extract(
            regexp_replace(order_date, '[^0-9-]', '', 'g'),
            '^(-?\d{4,7})(?:-(\d\d?)(?:-(\d\d?))?)?$',
            ['y', 'm', 'd']
        ) AS date
    FROM untyped
), typed AS (
    SELECT
        raw,
        try_cast(wholes[1] AS BIGINT) AS order_id,
        try_cast(wholes[2] AS BIGINT) AS customer_id,
        try_cast(wholes[3] AS BIGINT) AS product_id,
        try_cast(wholes[4] AS INTEGER) AS quantity,
        try_cast(regexp_replace(number, '([\d.])[df]$', '\1') AS DOUBLE) AS price,
        try_cast(date.y AS INTEGER) AS y,
        coalesce(try_cast(date.m AS INTEGER), 1) AS m,
        coalesce(try_cast(date.d AS INTEGER), 1) AS d
    FROM parts
), totalled AS (
    SELECT
        * EXCLUDE (y, m, d),
        {{line_total}} AS total_price,
        CASE WHEN y BETWEEN -5877640 AND 5881580 AND try(make_date(2000 + y % 400, m, d)) IS NOT NULL
            THEN printf('%s%04d-%02d-%02d', if(y > 9999, '+', if(y < 0, '-', '')), abs(y), m, d)
        END AS order_date,
        order_date IS NOT NULL AND y NOT BETWEEN 1 AND 9999 AS far_off
    FROM typed
)
SELECT
    *,
    {{sale_fingerprint}} AS sys_hash,
    raw.sys_imported_at AS sys_imported_at,
    raw.sys_imported_from AS sys_imported_from
FROM totalled
