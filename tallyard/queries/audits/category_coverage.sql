SELECT count(listed.category) AS categorized_rows, count(*) - categorized_rows AS uncategorized_rows
FROM {{report_detail}} LEFT JOIN {{listed_tasks}} AS listed USING (task_text)
