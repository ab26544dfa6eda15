WITH dated AS (
    SELECT id, report_month, {{whole_number plant}} AS plant, agent,
           (SELECT max(s.saved_month) FROM plant_snapshots AS s
            WHERE s.saved_month <= report_month) AS saved_month
    FROM incidents
)
SELECT dated.*, s.plant IS NOT NULL AS is_matched, s.coordinator, s.region
FROM dated
LEFT JOIN (SELECT * REPLACE ({{whole_number plant}} AS plant) FROM plant_snapshots) AS s
    ON s.saved_month = dated.saved_month AND s.plant = dated.plant
