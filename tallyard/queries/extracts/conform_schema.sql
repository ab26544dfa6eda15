WITH present AS (
    SELECT file_id, name, CAST(min(place) - 1 AS INTEGER) AS place, CAST(count(*) AS INTEGER) AS n
    FROM (SELECT file_id, unnest(fields) AS name, generate_subscripts(fields, 1) AS place
          FROM {{csv_fields}} SEMI JOIN extract_files USING (file_id) WHERE record_no = 1)
    GROUP BY ALL
), expected AS (
    SELECT file_id, unnest(map_keys({{expected_headers}})) AS name,
           unnest(map_values({{expected_headers}})) AS column_name
    FROM extract_files
)
SELECT file_id, name AS header,
       CASE WHEN column_name IS NULL THEN 'extra' WHEN n IS NULL THEN 'missing' ELSE 'found' END AS status,
       column_name, place AS header_position, coalesce(n, 0) AS occurrences
FROM expected FULL JOIN present USING (file_id, name)
