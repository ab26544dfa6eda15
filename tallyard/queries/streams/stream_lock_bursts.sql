WITH locks AS (
    SELECT plant, id, {{serial_timestamp start_date}} AS moment
    FROM {{prepared_incidents incidents}}
    WHERE is_lock AND plant IS NOT NULL AND moment IS NOT NULL
), pauses AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY plant ORDER BY moment) AS pause FROM locks
), bursts AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY plant ORDER BY moment)
        AS burst_no
    FROM pauses
)
SELECT plant, min(moment) AS first_ts, max(moment) AS last_ts,
       count(*) AS row_count, count(DISTINCT id) AS work_items
FROM bursts
GROUP BY plant, burst_no
