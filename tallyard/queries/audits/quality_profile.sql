SELECT count(*) AS total_records,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM incidents)) AS duplicate_count,
       count(DISTINCT plant) AS unique_plants,
       count(DISTINCT task_text) AS unique_tasks
FROM incidents
