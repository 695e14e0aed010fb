WITH buyers AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (
        SELECT DISTINCT customer_id, product_id FROM fact_sales WHERE customer_id IS NOT NULL AND quantity > 0
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_buyers,
    count(*) / (a.n + b.n - count(*)) AS similarity
FROM buyers a JOIN buyers b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING 5 * count(*) >= a.n + b.n - count(*)
