WITH messages AS (
    SELECT file_id, record_no,
           CASE WHEN list_contains(header, 'Work item text') THEN 'name'
                WHEN len(header) >= 11 THEN 'position' ELSE 'none' END AS resolved_by,
           nullif(fields[coalesce(list_position(header, 'Work item text'), 11)], '') AS work_item_text
    FROM {{csv_records}} WHERE rejection IS NULL
)
SELECT * EXCLUDE (canonical_text)
FROM (SELECT *, {{evened_out work_item_text}} AS canonical_text FROM messages)
WHERE NOT {{has_lock_phrase canonical_text}}
