WITH steps AS (
    SELECT category AS from_category, lead(category) OVER on_ticket AS to_category,
           lead(start_date) OVER on_ticket - start_date AS gap
    FROM {{current_items}}
    WHERE plant IS NOT NULL AND ticket IS NOT NULL AND {{usable start_date}} IS NOT NULL
    WINDOW on_ticket AS (PARTITION BY plant, ticket ORDER BY start_date, id)
)
SELECT from_category, to_category, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS from_share,
       avg(gap) AS avg_gap_days
FROM steps
WHERE to_category IS NOT NULL
GROUP BY from_category, to_category
