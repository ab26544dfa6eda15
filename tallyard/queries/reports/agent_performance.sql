WITH owned AS (SELECT *, 0 AS period, agent AS owner FROM {{report_detail}})
SELECT owner AS agent, * EXCLUDE (period, owner) FROM {{scorecard owned}}
