WITH seen AS (
    SELECT id, report_month, dense_rank() OVER (ORDER BY report_month) AS month_no,
           count({{usable end_date}}) = 0 AS is_open,
           report_month = min(report_month) OVER (PARTITION BY id) AS is_new
    FROM incidents WHERE id IS NOT NULL GROUP BY id, report_month
), left_open AS (
    SELECT id, month_no + 1 AS month_no, true AS was_open FROM seen WHERE is_open
)
SELECT max(report_month) AS report_month,
       count(is_open) AS work_items,
       count(*) FILTER (is_new) AS new_items,
       count(is_open) FILTER (was_open) AS carried_items,
       count(*) FILTER (was_open AND NOT is_open) AS resolved_items,
       count(*) FILTER (is_open IS NULL) AS vanished_items,
       count(*) FILTER (is_open) AS open_items
FROM seen FULL JOIN left_open USING (id, month_no)
GROUP BY month_no
HAVING work_items > 0
