{{fact_merge}}
