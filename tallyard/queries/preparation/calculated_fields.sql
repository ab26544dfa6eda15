SELECT id, plant, ticket,
       {{serial_timestamp start_date}} AS start_ts,
       {{serial_timestamp ticket_date}} AS ticket_ts,
       CAST(year(start_ts) AS INTEGER) AS year,
       CAST(month(start_ts) AS INTEGER) AS month,
       monthname(start_ts) AS month_name,
       CAST(weekofyear(start_ts) AS INTEGER) AS week,
       CAST(floor({{usable start_date}} - {{usable ticket_date}}) AS BIGINT) AS days_since_ticket,
       CASE WHEN object_type = 'COMPLETED' THEN 1 ELSE 0 END AS is_completed,
       plant || '_' || ticket AS incident_id
FROM (SELECT * REPLACE ({{whole_number plant}} AS plant) FROM incidents)
