CAST(CAST(if(isfinite(total_price), total_price, 0) AS VARCHAR) AS DECIMAL(38, 2))
