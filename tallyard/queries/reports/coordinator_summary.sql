SELECT coordinator, category,
       count(id) AS total_incidents,
       sum({{known_quantity}}) AS total_quantity,
       count(*) FILTER (object_type = 'COMPLETED') AS completed_count,
       {{percentage completed_count / nullif(total_incidents, 0)}} AS completion_rate
FROM {{report_detail}}
WHERE coordinator IS NOT NULL
GROUP BY coordinator, category
