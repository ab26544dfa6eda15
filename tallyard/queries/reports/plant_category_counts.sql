SELECT agent, plant, category, count(id) AS incidents FROM {{report_detail}} GROUP BY ALL
