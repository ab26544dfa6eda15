SELECT * FROM {{report_detail}} WHERE task_text ILIKE '%apex%'
