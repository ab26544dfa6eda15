WITH faults AS (
    SELECT plant, count(*) AS lookup_rows,
           count(DISTINCT coordinator) AS coordinator_count, count(DISTINCT region) AS region_count,
           bool_or(coordinator IS NULL OR region IS NULL) AS is_incomplete
    FROM {{numbered_plants}} WHERE plant IS NOT NULL GROUP BY plant
)
SELECT faults.*, coalesce(n, 0) AS incident_rows, incident_rows * (lookup_rows - 1) AS extra_rows
FROM faults
LEFT JOIN (SELECT plant, count(*) AS n FROM {{cleaned_rows}} GROUP BY plant) USING (plant)
WHERE lookup_rows > 1 OR is_incomplete
