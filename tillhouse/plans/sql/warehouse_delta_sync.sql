WITH {{silver_merge_steps}}
SELECT 'insert' AS sync_action, count(*) AS copies, *
FROM (SELECT * FROM final EXCEPT ALL SELECT * FROM fact_sales) GROUP BY ALL
UNION ALL
SELECT 'delete', count(*), *
FROM (SELECT * FROM fact_sales EXCEPT ALL SELECT * FROM final) GROUP BY ALL
