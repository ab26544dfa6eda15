SELECT region, plant, unit, task_text, agent,
       count(*) AS row_count, sum({{known_quantity}}) AS quantity
FROM {{inventory_rows}}
WHERE region IS NOT NULL
GROUP BY ALL
