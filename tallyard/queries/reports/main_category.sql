SELECT agent, main_category FROM {{agent_performance}}
