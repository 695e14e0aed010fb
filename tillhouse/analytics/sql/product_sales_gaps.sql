WITH days AS (
    SELECT DISTINCT product_id, order_date, age FROM ({{aged_sales}}) WHERE quantity > 0 AND age > 0
), waits AS (
    SELECT *, age - lead(age, 1, 0) OVER (PARTITION BY product_id ORDER BY order_date) AS wait FROM days
)
SELECT product_id, order_date + 1 AS unsold_from, wait - 1 AS unsold_days,
    span / selling_days AS usual_wait_days, wait = age AS ongoing
FROM waits JOIN (
    SELECT product_id, max(age) AS span, count(*) AS selling_days FROM days GROUP BY ALL
) USING (product_id)
WHERE selling_days >= 20 AND wait * selling_days >= 8 * span
