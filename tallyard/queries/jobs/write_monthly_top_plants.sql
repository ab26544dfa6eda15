SELECT report_month, agent, plant, category,
       {{percentage n / nullif(sum(n) OVER (PARTITION BY report_month, agent), 0)}} || '%' AS pct,
       n AS incidents
FROM (SELECT report_month, agent, plant, category, count(id) AS n FROM {{report_detail}} GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY report_month, agent ORDER BY n DESC, plant, category) <= 3
