WITH detail AS (SELECT *, 0 AS period FROM {{report_detail}})
SELECT table_name, CAST(coalesce(n, 0) AS BIGINT) AS row_count, row_count = 0 AS is_empty
FROM {{report_names}} LEFT JOIN {{report_sizes detail}} USING (table_name)
