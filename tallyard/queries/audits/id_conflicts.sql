WITH variants AS (
    SELECT * EXCLUDE (extracted_at), count(*) AS copies FROM incidents WHERE id IS NOT NULL GROUP BY ALL
), value_counts AS (
    SELECT report_month, id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows,
           count(DISTINCT [COLUMNS(* EXCLUDE (report_month, id, copies))])
    FROM variants GROUP BY report_month, id HAVING sum(copies) > 1
), per_column AS (
    UNPIVOT value_counts ON COLUMNS(* EXCLUDE (report_month, id, row_count, distinct_rows))
    INTO NAME column_name VALUE n
)
SELECT report_month, id, row_count, distinct_rows,
       coalesce(string_agg(
           column_name, ',' ORDER BY list_position(map_values({{expected_headers}}), column_name)
       ) FILTER (n > 1), '') AS differing_columns
FROM per_column
GROUP BY ALL
