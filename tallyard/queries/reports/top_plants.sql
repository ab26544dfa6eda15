SELECT agent, plant, category,
       {{percentage incidents / nullif(sum(incidents) OVER (PARTITION BY agent), 0)}} || '%' AS pct,
       incidents
FROM {{plant_category_counts}}
QUALIFY row_number() OVER (PARTITION BY agent ORDER BY incidents DESC, plant, category) <= 3
