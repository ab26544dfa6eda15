SELECT count(*) AS total_rows,
       count(*) FILTER (task_text ILIKE '%apex%') AS apex_rows,
       count(*) FILTER (task_text ILIKE '%command%') AS command_rows,
       count(*) FILTER (task_text ILIKE '%apex%' AND task_text ILIKE '%command%') AS both_rows,
       total_rows - apex_rows - command_rows + both_rows AS neither_rows
FROM {{report_detail}}
