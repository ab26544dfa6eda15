WITH copies AS (
    SELECT saved_month, lag(saved_month) OVER (ORDER BY saved_month) AS previous_copy,
           lead(saved_month) OVER (ORDER BY saved_month) AS next_copy
    FROM (SELECT DISTINCT saved_month FROM plant_snapshots)
), listed AS (
    SELECT *, coalesce(lag(saved_month) OVER assignment <> previous_copy, true) AS starts_run
    FROM (SELECT DISTINCT saved_month, {{whole_number plant}} AS plant, coordinator, region
          FROM plant_snapshots)
    JOIN copies USING (saved_month)
    WHERE plant IS NOT NULL
    WINDOW assignment AS (PARTITION BY plant, coordinator, region ORDER BY saved_month)
), runs AS (
    SELECT plant, coordinator, region, valid_from, last(next_copy ORDER BY saved_month) AS valid_to
    FROM (SELECT *, max(saved_month) FILTER (starts_run) OVER (
              PARTITION BY plant, coordinator, region ORDER BY saved_month) AS valid_from FROM listed)
    GROUP BY ALL
)
SELECT runs.*,
       count(*) FILTER (report_month >= valid_from AND (valid_to IS NULL OR report_month < valid_to))
           AS incident_rows
FROM runs LEFT JOIN (SELECT {{whole_number plant}} AS plant, report_month FROM incidents) USING (plant)
GROUP BY ALL
