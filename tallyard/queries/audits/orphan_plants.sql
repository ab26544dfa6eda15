SELECT plant, count(*) AS row_count, row_number() OVER (ORDER BY plant) <= 5 AS is_example
FROM {{cleaned_rows}} ANTI JOIN {{numbered_plants}} USING (plant)
WHERE plant IS NOT NULL
GROUP BY plant
