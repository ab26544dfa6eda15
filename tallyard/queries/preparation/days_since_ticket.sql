SELECT id, days_since_ticket FROM {{calculated_fields}}
