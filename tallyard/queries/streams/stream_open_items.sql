SELECT agent, category, count(*) AS open_items, min({{usable start_date}}) AS oldest_start
FROM {{current_items}}
WHERE {{usable end_date}} IS NULL
GROUP BY ALL
