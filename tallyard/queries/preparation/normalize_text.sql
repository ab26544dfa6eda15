SELECT id, work_item_text, {{wording work_item_text}} AS normalized_text FROM incidents
