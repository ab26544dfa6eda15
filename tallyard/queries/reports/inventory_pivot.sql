SELECT region, plant, agent,
       coalesce(avg(quantity) FILTER (unit = 'TON'), 0) AS qty_ton,
       coalesce(avg(quantity) FILTER (unit = 'TO'), 0) AS qty_to,
       coalesce(avg(quantity) FILTER (unit = 'YD3'), 0) AS qty_yd3
FROM {{inventory_unit_totals}}
GROUP BY ALL
