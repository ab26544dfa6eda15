-- levenshtein counts bytes here, so each character outside ASCII is first made one byte long.
-- That is exact as long as the listed tasks are ASCII.
WITH unmapped AS (
    SELECT task_text, count(*) AS row_count,
           min(report_month) AS first_month, max(report_month) AS last_month
    FROM incidents ANTI JOIN task_categories USING (task_text)
    WHERE task_text IS NOT NULL GROUP BY task_text
)
SELECT unmapped.*, nearest.*
FROM unmapped LEFT JOIN LATERAL (
    SELECT entry.task_text AS nearest_task, entry.category AS nearest_category,
           CAST(levenshtein(regexp_replace(lower(unmapped.task_text), '[^\x00-\x7F]', chr(127), 'g'),
                            lower(entry.task_text)) AS INTEGER) AS edit_distance
    FROM task_categories AS entry ORDER BY edit_distance, entry_no DESC LIMIT 1
) AS nearest ON true
