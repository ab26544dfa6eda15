SELECT agent, team_agent, count(*) AS row_count
FROM {{clean_incidents}}
JOIN (SELECT DISTINCT agent AS team_agent FROM team_agents)
    ON {{evened_out agent}} = {{evened_out team_agent}}
WHERE agent NOT IN (FROM team_agents)
GROUP BY ALL
