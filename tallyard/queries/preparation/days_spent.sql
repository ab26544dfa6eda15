SELECT id, {{whole_days}} AS days_spent FROM incidents
