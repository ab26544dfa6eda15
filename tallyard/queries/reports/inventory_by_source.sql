WITH cells AS (
    SELECT region, plant, agent,
           coalesce(sum({{known_quantity}}) FILTER (unit = 'TON'), 0) AS qty_ton,
           coalesce(sum({{known_quantity}}) FILTER (unit = 'TO'), 0) AS qty_to,
           coalesce(sum({{known_quantity}}) FILTER (unit = 'YD3'), 0) AS qty_yd3
    FROM {{report_detail}}
    WHERE region IS NOT NULL
      AND (task_text ILIKE '%apex%' AND unit IN ('TON', 'TO')
           OR task_text ILIKE '%command%' AND unit = 'YD3')
    GROUP BY ALL
)
SELECT *,
       {{unit_percentage qty_ton}} AS pct_ton,
       {{unit_percentage qty_to}} AS pct_to,
       {{unit_percentage qty_yd3}} AS pct_yd3
FROM cells
WINDOW whole AS ()
