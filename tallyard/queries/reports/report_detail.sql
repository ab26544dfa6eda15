SELECT i.* EXCLUDE (category), p.coordinator, p.region, p.market_name,
       p.stronghold AS stronghold_coord, i.category
FROM {{cleaned_rows}} AS i
JOIN {{numbered_plants}} AS p ON i.plant = p.plant
WHERE agent IN (SELECT agent FROM team_agents)
