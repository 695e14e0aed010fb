WITH sales AS ({{fact_merge}})
{{customer_measures}}
