WITH prepared AS MATERIALIZED {{prepared_incidents incidents}}, listed AS (
    SELECT plant, count(*) AS partners FROM {{numbered_plants}} WHERE plant IS NOT NULL GROUP BY plant
), weighed AS MATERIALIZED (
    -- Each incident with the number of rows that it has become after each stage.
    SELECT report_month, plant, agent, category,
           CAST(NOT is_lock AS INTEGER) AS cleaned,
           cleaned * coalesce(partners, 0) AS joined,
           CASE WHEN agent IN (SELECT agent FROM team_agents) THEN joined ELSE 0 END AS allowed,
           coalesce(task_text ILIKE '%apex%', false) AS is_apex,
           coalesce(task_text ILIKE '%command%', false) AS is_command,
           coalesce(task_text IN (SELECT task_text FROM task_categories), false) AS is_listed
    FROM prepared LEFT JOIN listed USING (plant)
), fixed AS (
    SELECT report_month, unnest(CAST([
        ('rows_out', 'loaded', count(*)),
        ('rows_out', 'cleaned', sum(cleaned)),
        ('rows_out', 'joined', sum(joined)),
        ('rows_out', 'allowed', sum(allowed)),
        ('rows_removed', 'loaded', 0),
        ('rows_removed', 'cleaned', sum(1 - cleaned)),
        ('rows_removed', 'joined', sum(cleaned - joined)),
        ('rows_removed', 'allowed', sum(joined - allowed)),
        ('match', 'rows_before', sum(cleaned)),
        ('match', 'rows_after', sum(joined)),
        ('match', 'rows_filtered', sum(cleaned - joined)),
        ('match', 'match_rate', sum(joined) / nullif(sum(cleaned), 0) * 100),
        ('match', 'unmatched_rows', count(*) FILTER (cleaned > joined)),
        ('match', 'extra_rows', sum(greatest(joined - 1, 0))),
        ('match', 'duplicated_plants', (SELECT count(*) FROM listed WHERE partners > 1)),
        ('source', 'total_rows', sum(allowed)),
        ('source', 'apex_rows', sum(if(is_apex, allowed, 0))),
        ('source', 'command_rows', sum(if(is_command, allowed, 0))),
        ('source', 'both_rows', sum(if(is_apex AND is_command, allowed, 0))),
        ('source', 'neither_rows', sum(if(is_apex OR is_command, 0, allowed))),
        ('coverage', 'categorized_rows', sum(if(is_listed, allowed, 0))),
        ('coverage', 'uncategorized_rows', sum(if(is_listed, 0, allowed)))
    ] AS STRUCT(section VARCHAR, item VARCHAR, figure DOUBLE)[]), recursive := true)
    FROM weighed GROUP BY report_month
), counted AS (
    SELECT report_month, 'category', category, sum(allowed) AS figure FROM weighed GROUP BY ALL
    UNION ALL
    SELECT report_month, 'agent', agent, sum(allowed) FROM weighed GROUP BY ALL
    UNION ALL
    SELECT report_month, 'unlisted_plant', CAST(plant AS VARCHAR), sum(cleaned)
    FROM weighed WHERE plant IS NOT NULL AND joined = 0 GROUP BY ALL
)
SELECT * FROM fixed UNION ALL SELECT * FROM counted WHERE figure > 0
