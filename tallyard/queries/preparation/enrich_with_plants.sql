SELECT i.*, p.coordinator, p.region, p.market_name, p.stronghold AS stronghold_coord
FROM (SELECT * REPLACE ({{whole_number plant}} AS plant) FROM incidents) AS i
JOIN {{numbered_plants}} AS p ON i.plant = p.plant
