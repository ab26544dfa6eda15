SELECT id, work_item_text, {{evened_out work_item_text}} AS canonical_text FROM incidents
