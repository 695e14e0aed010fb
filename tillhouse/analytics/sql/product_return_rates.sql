SELECT product_id, count(*) AS n_lines,
    sum(greatest(quantity, 0))::BIGINT AS units_sold,
    -sum(least(quantity, 0))::BIGINT AS units_returned,
    sum(if(quantity < 0, -amount, 0))::DOUBLE AS refunded,
    count(*) FILTER (quantity < 0) / n_lines AS return_share,
    if(return_share = 0, 0, (
        2 * n_lines * return_share + 1.96 ** 2
        - 1.96 * sqrt(1.96 ** 2 + 4 * n_lines * return_share * (1 - return_share))
    ) / (2 * (n_lines + 1.96 ** 2))) AS return_share_floor
FROM ({{dated_sales}})
WHERE product_id IS NOT NULL AND quantity <> 0
GROUP BY product_id
