SELECT agent, count(*) AS row_count FROM {{report_detail}} GROUP BY agent
