WITH incidents AS MATERIALIZED {{replace_redelivered_extracts}}, dated AS MATERIALIZED (
    SELECT *, agent AS period FROM {{report_detail}}
), sizes AS (
    SELECT period AS agent, map(list(table_name), list(CAST(n AS BIGINT))) AS rows_in
    FROM {{report_sizes dated}} GROUP BY period
)
SELECT card.*,
       rows_in['Resumen'] AS rows_in_resumen,
       coalesce(rows_in['APEX'], 0) AS rows_in_apex,
       coalesce(rows_in['COMMAND'], 0) AS rows_in_command,
       rows_in['Plants'] AS rows_in_plants,
       coalesce(rows_in['Inventory'], 0) AS rows_in_inventory,
       mix.total AS issues_total
FROM {{agent_performance}} AS card JOIN sizes USING (agent) JOIN {{issue_mix}} AS mix USING (agent)
