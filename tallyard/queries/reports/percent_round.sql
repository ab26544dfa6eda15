SELECT *, {{percentage incidents / nullif(sum(incidents) OVER (PARTITION BY agent), 0)}} AS pct
FROM (SELECT agent, plant, count(id) AS incidents FROM {{report_detail}} GROUP BY ALL)
