sha256(coalesce(array_to_string(
    [order_id::VARCHAR, customer_id::VARCHAR, product_id::VARCHAR, quantity::VARCHAR]
    || list_transform([price, total_price], lambda x: CASE
        WHEN isnan(x) THEN 'NaN'
        WHEN isinf(x) THEN if(x < 0, '-Infinity', 'Infinity')
        WHEN x = 0 OR (abs(x) >= 0.001 AND abs(x) < 1e7) THEN x::VARCHAR
        ELSE if(x < 0, '-', '')
            || regexp_replace(regexp_replace(
                trim(regexp_replace(x::VARCHAR, 'e.*|[-.]', '', 'g'), '0'), '^(.)', '\1.'), '\.$', '.0')
            || 'E' || split_part(printf('%.16e', x), 'e', 2)::INTEGER
    END)
    || [order_date::VARCHAR],
    ','
), ''))
