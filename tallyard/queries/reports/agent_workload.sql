SELECT agent, avg_days_spent, tickets_processed, associated_plants FROM {{agent_performance}}
