SELECT agent, category, n AS work_items,
       days[(n * 50 + 99) // 100] AS p50_days,
       days[(n * 90 + 99) // 100] AS p90_days,
       days[(n * 99 + 99) // 100] AS p99_days,
       days[n] AS max_days
FROM (
    SELECT agent, category, count(*) AS n, list_sort(list(end_date - start_date)) AS days
    FROM {{current_items}}
    WHERE agent IS NOT NULL AND {{usable end_date}} >= {{usable start_date}}
    GROUP BY ALL
)
