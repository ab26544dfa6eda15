SELECT plant_text, {{whole_number plant_text}} AS plant, row_count
FROM (SELECT plant AS plant_text, count(*) AS row_count FROM incidents GROUP BY plant)
WHERE plant_text IS NOT NULL
