SELECT start_month, first_report_month, count(*) AS work_items
FROM (
    SELECT strftime(min({{serial_date start_date}}), '%Y-%m') AS start_month,
           min(report_month) AS first_report_month
    FROM incidents WHERE id IS NOT NULL GROUP BY id
)
WHERE start_month < first_report_month
GROUP BY ALL
