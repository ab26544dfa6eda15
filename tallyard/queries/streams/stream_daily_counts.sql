SELECT {{serial_date start_date}} AS start_day, category, count(*) AS row_count,
       count(*) FILTER (object_type = 'COMPLETED') AS completed_rows,
       count(*) FILTER (CAST(extracted_at AS DATE) - {{serial_date start_date}} > 45) AS late_rows
FROM {{cleaned_rows}}
WHERE start_day IS NOT NULL
GROUP BY ALL
