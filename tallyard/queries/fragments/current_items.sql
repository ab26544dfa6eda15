WITH current_rows AS {{upsert_work_items}}
SELECT * EXCLUDE (is_lock) FROM {{prepared_incidents current_rows}} WHERE NOT is_lock
