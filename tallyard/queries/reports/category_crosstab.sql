SELECT coordinator, plant,
       count(id) FILTER (category = 'Contract') AS contract,
       count(id) FILTER (category = 'Incomplete') AS incomplete,
       count(id) FILTER (category = 'Interface') AS interface,
       count(id) FILTER (category = 'Inventory') AS inventory,
       count(id) FILTER (category = 'Other') AS other,
       count(id) FILTER (category = 'Pricing') AS pricing,
       count(id) FILTER (category = 'STPO') AS stpo,
       count(id) AS total
FROM {{report_detail}}
WHERE coordinator IS NOT NULL
GROUP BY ALL
