SELECT incidents.*, coalesce(listed.category, 'Other') AS category
FROM incidents LEFT JOIN {{listed_tasks}} AS listed USING (task_text)
