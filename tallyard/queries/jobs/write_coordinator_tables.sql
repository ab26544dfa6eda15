SELECT 'coordinator_summary' AS table_name, count(*) AS row_count, count(*) = 0 AS is_empty
FROM {{coordinator_summary}}
UNION ALL
SELECT 'category_crosstab', count(*), count(*) = 0 FROM {{category_crosstab}}
