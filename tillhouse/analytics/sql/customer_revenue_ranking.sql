WITH ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(greatest(amount, 0)) OVER best AS gains,
        sum(greatest(amount, 0)) OVER () AS total
    FROM (
        SELECT customer_id, sum(amount) AS amount
        FROM ({{dated_sales}}) WHERE customer_id IS NOT NULL GROUP BY ALL
    )
    WINDOW best AS (ORDER BY amount DESC, customer_id)
)
SELECT customer_id, amount::DOUBLE AS revenue, revenue_rank,
    gains::DOUBLE / nullif(total, 0)::DOUBLE AS running_share,
    CASE
        WHEN amount <= 0 THEN 'C'
        WHEN (gains - amount) * 100 < total * 80 THEN 'A'
        WHEN (gains - amount) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
