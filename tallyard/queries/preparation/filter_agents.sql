SELECT * FROM incidents WHERE agent IN (SELECT agent FROM team_agents)
