SELECT task_text, arg_max(category, entry_no) AS category FROM task_categories GROUP BY task_text
