SELECT * FROM ({{aged_sales}}) WHERE customer_id IS NOT NULL AND quantity > 0 AND age > 0
