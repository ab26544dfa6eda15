SELECT id, report_month, work_item_text, {{evened_out work_item_text}} AS canonical_text
FROM incidents
WHERE NOT {{has_lock_phrase canonical_text}}
