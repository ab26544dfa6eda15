SELECT id, year, month, month_name, week FROM {{calculated_fields}}
