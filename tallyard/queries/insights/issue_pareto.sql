SELECT category, issue, row_count,
       row_number() OVER ranked AS place,
       sum(row_count) OVER ranked / sum(row_count) OVER whole AS cumulative_share,
       (sum(row_count) OVER ranked - row_count) * 5 < sum(row_count) OVER whole * 4 AS is_leading
FROM (
    SELECT category, work_item_text AS issue, count(*) AS row_count
    FROM {{report_detail}} WHERE work_item_text <> '' GROUP BY ALL
)
WINDOW whole AS (PARTITION BY category),
       ranked AS (PARTITION BY category ORDER BY row_count DESC, issue)
