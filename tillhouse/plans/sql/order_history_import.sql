WITH sales AS (
    SELECT l_orderkey AS order_id, o_custkey AS customer_id, l_partkey AS product_id,
        try_cast(trunc(l_quantity) AS INTEGER) AS quantity, l_extendedprice AS price,
        {{line_total}} AS total_price
    FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey
)
{{product_measures}}
