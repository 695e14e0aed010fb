CASE WHEN abs(quantity * price) < 1e15
    THEN (quantity * price)::VARCHAR::DECIMAL(38, 2)::VARCHAR::DOUBLE
    ELSE quantity * price
END
