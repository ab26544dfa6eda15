SELECT *
FROM (SELECT * REPLACE ({{wording work_item_text}} AS work_item_text) FROM incidents)
WHERE NOT {{has_lock_phrase work_item_text}}
