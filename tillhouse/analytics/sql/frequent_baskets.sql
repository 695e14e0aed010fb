WITH RECURSIVE items AS MATERIALIZED (
    SELECT *, count(DISTINCT order_id) OVER () AS n FROM ({{basket_items}})
), occurrences AS (
    SELECT order_id, [product_id] AS ids, n FROM items
    UNION ALL
    SELECT o.order_id, list_append(ids, product_id), o.n
    FROM occurrences o JOIN items i ON i.order_id = o.order_id AND product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= greatest(10, o.n / 1000)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INTEGER AS n_products,
    count(*) AS n_orders, count(*) / n AS support
FROM occurrences
WHERE len(ids) > 1
GROUP BY ids, n
