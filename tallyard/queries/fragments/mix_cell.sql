CASE WHEN bool_or(category = ':value') THEN max(pct) FILTER (category = ':value') || '%' ELSE '0%' END
