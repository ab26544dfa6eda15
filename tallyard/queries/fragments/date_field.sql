coalesce(
    {{decimal_number :value}},
    CASE WHEN {{text_date_serial :value}} BETWEEN 0 AND 132000 THEN {{text_date_serial :value}} END)
