SELECT plant, row_count FROM {{orphan_plants}} WHERE is_example
