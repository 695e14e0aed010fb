WITH sales AS (SELECT * FROM fact_sales)
{{customer_measures}}
