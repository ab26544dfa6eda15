SELECT plant, product_code, unit, count(*) AS open_items, sum({{known_quantity}}) AS quantity,
       min({{serial_date ticket_date}}) AS oldest_ticket_day
FROM {{current_items}}
WHERE category = 'Inventory' AND plant IS NOT NULL AND {{usable end_date}} IS NULL
GROUP BY ALL
