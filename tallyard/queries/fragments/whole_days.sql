greatest(coalesce(CAST(floor({{usable end_date}} - {{usable start_date}}) AS BIGINT), 0), 0)
