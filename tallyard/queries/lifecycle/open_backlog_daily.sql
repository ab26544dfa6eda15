WITH items AS (
    SELECT plant, {{serial_date start_date}} AS opens,
           CASE WHEN {{usable end_date}} IS NOT NULL
                THEN greatest(opens, {{serial_date end_date}}) END AS closes
    FROM {{current_items}} WHERE plant IS NOT NULL AND opens IS NOT NULL
), days AS (
    SELECT plant, CAST(unnest(
        (SELECT generate_series(min(opens), max(opens), INTERVAL 1 DAY) FROM items)) AS DATE) AS day
    FROM (SELECT DISTINCT plant FROM items)
)
SELECT plant, day AS backlog_day,
       count(*) FILTER (opens = day) AS opened_items,
       count(*) FILTER (closes = day) AS closed_items,
       count(*) FILTER (opens <= day AND (closes IS NULL OR closes > day)) AS open_items
FROM days JOIN items USING (plant)
GROUP BY ALL
