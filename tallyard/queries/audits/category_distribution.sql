WITH coverage AS {{category_coverage}}
SELECT category, count(*) AS row_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS place,
       (SELECT coverage.categorized_rows FROM coverage) AS categorized_rows,
       (SELECT coverage.uncategorized_rows FROM coverage) AS uncategorized_rows
FROM {{report_detail}}
GROUP BY category
