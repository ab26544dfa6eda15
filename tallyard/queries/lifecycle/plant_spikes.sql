WITH daily AS (
    SELECT plant, {{serial_date start_date}} AS start_day, count(DISTINCT id) AS work_items
    FROM {{prepared_incidents incidents}}
    WHERE id IS NOT NULL AND plant IS NOT NULL AND start_day IS NOT NULL
    GROUP BY ALL
)
SELECT today.*, coalesce(sum(earlier.work_items), 0) / 28 AS baseline
FROM daily AS today
LEFT JOIN daily AS earlier
    ON earlier.plant = today.plant AND today.start_day - earlier.start_day BETWEEN 1 AND 28
WHERE today.work_items >= 5 AND today.start_day >= (SELECT min(start_day) + 28 FROM daily)
GROUP BY today.plant, today.start_day, today.work_items
HAVING today.work_items * 28 > coalesce(sum(earlier.work_items), 0) * 3
