SELECT agent, main_category, issue, occurrences FROM {{agent_performance}}
