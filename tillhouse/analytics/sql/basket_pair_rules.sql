WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets, count(DISTINCT order_id) OVER () AS n
    FROM ({{basket_items}})
)
SELECT a.product_id, b.product_id AS also_product_id, count(*) AS pair_orders,
    count(*) / a.n AS support, count(*) / a.baskets AS confidence, confidence / (b.baskets / a.n) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.n, a.baskets, b.baskets
HAVING count(*) >= 3
