-- The rows of each report table, per period of the given detail rows.
SELECT period, 'Resumen' AS table_name, count(*) AS n FROM :value GROUP BY period
UNION ALL
SELECT period, 'APEX', count(*) FROM :value WHERE task_text ILIKE '%apex%' GROUP BY period
UNION ALL
SELECT period, 'COMMAND', count(*) FROM :value WHERE task_text ILIKE '%command%' GROUP BY period
UNION ALL
SELECT period, 'Billing Coordinators', count(DISTINCT agent) FROM :value GROUP BY period
UNION ALL
SELECT period, 'Plants', sum(least(pairs, 3))
FROM (SELECT period, count(DISTINCT (plant, category)) AS pairs FROM :value GROUP BY period, agent)
GROUP BY period
UNION ALL
SELECT period, 'Issues', count(DISTINCT agent) FROM :value GROUP BY period
UNION ALL
SELECT period, 'Inventory', count(DISTINCT (region, plant, agent))
FROM :value WHERE {{is_unposted}} AND region IS NOT NULL GROUP BY period
