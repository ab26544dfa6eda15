SELECT agent,
       count(*) FILTER (kind = 'no start') AS no_start_rows,
       count(*) FILTER (kind = 'no end') AS no_end_rows,
       count(*) FILTER (kind = 'reversed') AS reversed_rows,
       count(*) FILTER (kind = 'valid') AS valid_rows,
       avg({{whole_days}}) FILTER (kind = 'valid') AS avg_days_valid,
       avg({{whole_days}}) AS avg_days_spent
FROM (
    SELECT *, CASE WHEN {{usable start_date}} IS NULL THEN 'no start'
                   WHEN {{usable end_date}} IS NULL THEN 'no end'
                   WHEN end_date < start_date THEN 'reversed' ELSE 'valid' END AS kind
    FROM {{report_detail}}
)
GROUP BY agent
