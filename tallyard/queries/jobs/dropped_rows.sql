SELECT * EXCLUDE (wording, number),
       CASE WHEN {{has_lock_phrase wording}} THEN 'lock_message'
            WHEN number IS NULL THEN 'bad_plant'
            WHEN NOT EXISTS (FROM {{numbered_plants}} AS p WHERE p.plant = number) THEN 'unknown_plant'
            WHEN NOT EXISTS (FROM team_agents AS t WHERE t.agent = i.agent) THEN 'agent_not_listed'
       END AS reason
FROM (
    SELECT *, {{wording work_item_text}} AS wording, {{whole_number plant}} AS number FROM incidents
) AS i
WHERE reason IS NOT NULL
