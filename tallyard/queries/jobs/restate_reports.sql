WITH team_rows AS MATERIALIZED (
    SELECT report_month, plant,
           (SELECT max(s.saved_month) FROM plant_snapshots AS s
            WHERE s.saved_month <= report_month) AS saved_month
    FROM {{cleaned_rows}} WHERE agent IN (SELECT agent FROM team_agents)
), copies AS (
    SELECT * REPLACE ({{whole_number plant}} AS plant) FROM plant_snapshots
), counted AS (
    SELECT report_month, plant, coordinator, region, market_name, stronghold AS stronghold_coord,
           saved_month,
           count(*) FILTER (is_first) AS published_rows,
           count(*) FILTER (NOT is_first) AS restated_rows
    FROM (
        SELECT *, true AS is_first FROM team_rows JOIN copies USING (saved_month, plant)
        UNION ALL BY NAME
        SELECT *, false AS is_first FROM team_rows JOIN {{numbered_plants}} USING (plant)
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (published_rows, restated_rows),
       CASE WHEN sum(published_rows) OVER same_plant = 0 THEN 'added'
            WHEN sum(restated_rows) OVER same_plant = 0 THEN 'removed'
            ELSE 'changed' END AS change_kind,
       published_rows, restated_rows
FROM counted
WINDOW same_plant AS (PARTITION BY report_month, plant)
QUALIFY published_rows <> restated_rows
