CASE WHEN {{decimal_number :value}} % 1 = 0 THEN CAST({{decimal_number :value}} AS BIGINT) END
