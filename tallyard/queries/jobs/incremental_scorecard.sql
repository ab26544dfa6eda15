WITH owned AS (
    SELECT *, agent AS owner
    FROM {{report_detail}}
    JOIN (SELECT DISTINCT report_month AS period FROM incidents) ON report_month <= period
)
SELECT period AS through_month, owner AS agent, * EXCLUDE (period, owner) FROM {{scorecard owned}}
