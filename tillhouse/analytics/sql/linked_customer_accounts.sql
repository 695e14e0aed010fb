WITH RECURSIVE filings AS (SELECT DISTINCT order_id, customer_id FROM fact_sales), links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM filings a JOIN filings b ON a.order_id = b.order_id AND a.customer_id <> b.customer_id
), reachable AS (
    SELECT customer_id, customer_id AS reached FROM filings WHERE customer_id IS NOT NULL
    UNION
    SELECT r.customer_id, l.other FROM reachable r JOIN links l ON l.customer_id = r.reached
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links l WHERE l.customer_id = r.customer_id) AS direct_links
FROM reachable r
GROUP BY customer_id
