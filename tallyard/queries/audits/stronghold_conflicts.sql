SELECT plant, stronghold, stronghold_coord, count(*) AS row_count
FROM {{report_detail}}
WHERE stronghold <> stronghold_coord
GROUP BY ALL
