WITH holders AS (
    SELECT id, report_month, first(agent ORDER BY extracted_at DESC, agent) AS to_agent
    FROM incidents WHERE id IS NOT NULL AND agent IS NOT NULL GROUP BY ALL
)
SELECT from_agent, to_agent, count(*) AS handoffs, count(DISTINCT id) AS work_items,
       from_agent IN (FROM team_agents) AND to_agent NOT IN (FROM team_agents) AS leaves_team
FROM (SELECT *, lag(to_agent) OVER (PARTITION BY id ORDER BY report_month) AS from_agent FROM holders)
WHERE from_agent <> to_agent
GROUP BY from_agent, to_agent
