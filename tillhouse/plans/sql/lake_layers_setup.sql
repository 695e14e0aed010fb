SELECT 'bronze' AS layer, 'tb_sales' AS table_name, 'bronze/tb_sales' AS table_folder,
    '' AS partition_columns, 8 AS n_columns, count(*) AS n_rows,
    count(DISTINCT sys_imported_at) AS n_loads
FROM bronze_sales
UNION ALL
SELECT 'silver', 'tb_sales', 'silver/tb_sales', '', 10, count(*), count(DISTINCT sys_imported_at)
FROM silver_sales
UNION ALL
SELECT 'gold', 'tb_fact_sales', 'gold/tb_fact_sales', 'sale_year,sale_month', 13, count(*),
    count(DISTINCT sys_imported_at)
FROM fact_sales
