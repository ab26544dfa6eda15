WITH owned AS (
    SELECT *, 0 AS period, coordinator AS owner FROM {{report_detail}} WHERE coordinator IS NOT NULL
)
SELECT owner AS coordinator, * EXCLUDE (period, owner) FROM {{scorecard owned}}
