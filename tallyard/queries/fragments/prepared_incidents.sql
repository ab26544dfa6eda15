-- Every incident with its wording, plant number, category and whether it reports a lock.
SELECT worded.*,
       coalesce(listed.category, 'Other') AS category,
       {{has_lock_phrase work_item_text}} AS is_lock
FROM (
    SELECT * REPLACE ({{wording work_item_text}} AS work_item_text, {{whole_number plant}} AS plant)
    FROM :value
) AS worded
LEFT JOIN {{listed_tasks}} AS listed USING (task_text)
