SELECT * EXCLUDE (is_lock) FROM {{prepared_incidents incidents}} WHERE NOT is_lock
