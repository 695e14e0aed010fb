WITH untyped AS (SELECT * FROM bronze_sales)
SELECT * EXCLUDE (raw, far_off) FROM ({{typed_rows}})
