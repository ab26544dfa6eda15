WITH detail AS (SELECT *, report_month AS period FROM {{report_detail}}), entries AS (
    SELECT period, unnest((SELECT list(table_name) FROM {{report_names}})) AS table_name
    FROM (SELECT DISTINCT report_month AS period FROM incidents)
)
SELECT period AS report_month, table_name,
       CAST(coalesce(n, 0) AS BIGINT) AS row_count, row_count = 0 AS is_empty
FROM entries LEFT JOIN {{report_sizes detail}} USING (period, table_name)
