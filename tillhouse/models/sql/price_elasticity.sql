SELECT product_id, count(*) AS n_rows, count(DISTINCT price) AS n_prices,
    if(min(quantity) = max(quantity), 0, regr_slope(ln(quantity), ln(price))) AS elasticity,
    avg(ln(quantity)) - elasticity * avg(ln(price)) AS intercept,
    if(min(quantity) = max(quantity), NULL, corr(ln(quantity), ln(price)) ** 2) AS r_squared
FROM fact_sales
WHERE product_id IS NOT NULL AND quantity > 0 AND isfinite(price) AND price > 0
GROUP BY product_id
HAVING n_rows >= 20 AND n_prices >= 3
