SELECT agent,
       {{mix_cell Contract}} AS contract,
       {{mix_cell Interface}} AS interface,
       {{mix_cell Inventory}} AS inventory,
       {{mix_cell Pricing}} AS pricing,
       {{mix_cell STPO}} AS stpo,
       {{mix_cell Incomplete}} AS incomplete,
       round_even(sum(pct * is_named) * 100, 0) / 100 || '%' AS total
FROM (
    SELECT *, CAST(category IN ('Contract', 'Interface', 'Inventory', 'Pricing', 'STPO', 'Incomplete')
                   AS INTEGER) AS is_named
    FROM {{share_of_agent}}
)
GROUP BY agent
