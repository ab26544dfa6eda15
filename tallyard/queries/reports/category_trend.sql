WITH monthly AS (
    SELECT plant, category, date_trunc('month', {{serial_date start_date}}) AS month,
           count(DISTINCT id) AS n
    FROM {{report_detail}}
    WHERE id IS NOT NULL AND {{usable start_date}} IS NOT NULL
    GROUP BY ALL
)
SELECT now.plant, now.category, strftime(now.month, '%Y-%m') AS start_month,
       now.n AS work_items,
       coalesce(one.n, 0) AS previous_items,
       (now.n - one.n) / one.n * 100 AS change_pct,
       now.n + coalesce(one.n, 0) + coalesce(two.n, 0) AS three_month_items
FROM monthly AS now
LEFT JOIN monthly AS one ON one.plant = now.plant AND one.category = now.category
    AND one.month = now.month - INTERVAL 1 MONTH
LEFT JOIN monthly AS two ON two.plant = now.plant AND two.category = now.category
    AND two.month = now.month - INTERVAL 2 MONTH
