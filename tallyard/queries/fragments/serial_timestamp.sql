TIMESTAMP '1899-12-30' + to_seconds(CAST(round({{usable :value}} * 86400) AS BIGINT))
