SELECT *,
       {{unit_percentage qty_ton}} AS pct_ton,
       {{unit_percentage qty_to}} AS pct_to,
       {{unit_percentage qty_yd3}} AS pct_yd3
FROM {{inventory_pivot}}
WINDOW whole AS (PARTITION BY agent)
