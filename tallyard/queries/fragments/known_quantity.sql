CASE WHEN NOT isnan(delivery_quantity) THEN delivery_quantity ELSE 0 END
