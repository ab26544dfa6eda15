SELECT report_month, id, plant, agent, product_code, unit, delivery_quantity,
       exp(avg(ln(delivery_quantity)) OVER (PARTITION BY product_code, unit)) AS usual_quantity
FROM {{report_detail}}
WHERE product_code IS NOT NULL AND unit IS NOT NULL
  AND isfinite(delivery_quantity) AND delivery_quantity > 0
QUALIFY delivery_quantity > usual_quantity * 100
