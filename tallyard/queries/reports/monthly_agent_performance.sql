WITH owned AS (SELECT *, report_month AS period, agent AS owner FROM {{report_detail}})
SELECT period AS report_month, owner AS agent, * EXCLUDE (period, owner),
       CAST(rank() OVER (PARTITION BY period ORDER BY avg_days_spent) AS INTEGER) AS speed_rank,
       lag(avg_days_spent) OVER (PARTITION BY owner ORDER BY period) AS previous_avg_days
FROM {{scorecard owned}}
