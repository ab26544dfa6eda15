SELECT CASE grouping(region, market_name, plant)
           WHEN 0 THEN 'plant' WHEN 1 THEN 'market' WHEN 3 THEN 'region' ELSE 'total' END AS group_level,
       region, market_name, plant,
       count(*) AS row_count,
       count(DISTINCT id) AS work_items,
       count(*) FILTER (object_type = 'COMPLETED') AS completed_rows,
       avg({{whole_days}}) AS avg_days_spent
FROM {{report_detail}}
GROUP BY ROLLUP (region, market_name, plant)
HAVING count(*) > 0
