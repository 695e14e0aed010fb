WITH sales AS ({{daily_sales_run}})
{{customer_measures}}
