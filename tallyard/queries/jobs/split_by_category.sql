SELECT category,
       CAST(row_number() OVER (ORDER BY category = 'Other', min(entry_no)) AS INTEGER) AS subset_no,
       count(*) AS row_count
FROM {{report_detail}}
LEFT JOIN (SELECT category, min(entry_no) AS entry_no FROM task_categories GROUP BY ALL) USING (category)
GROUP BY category
