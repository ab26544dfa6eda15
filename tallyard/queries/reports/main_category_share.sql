SELECT agent, main_category, category_count, category_pct FROM {{agent_performance}}
