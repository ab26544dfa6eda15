SELECT plant, ticket, count(DISTINCT id) AS work_items,
       string_agg(DISTINCT category, ',' ORDER BY category) AS categories,
       count(DISTINCT agent) AS agent_count,
       min({{usable start_date}}) AS first_start,
       max({{usable end_date}}) AS last_end
FROM {{cleaned_rows}}
WHERE id IS NOT NULL AND ticket IS NOT NULL AND plant IS NOT NULL
GROUP BY plant, ticket
HAVING work_items >= 2
