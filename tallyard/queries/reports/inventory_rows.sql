SELECT region, plant, unit, task_text, agent, delivery_quantity
FROM {{report_detail}}
WHERE {{is_unposted}}
