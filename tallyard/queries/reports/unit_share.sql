SELECT region, plant, agent, pct_ton, pct_to, pct_yd3 FROM {{inventory_report}}
