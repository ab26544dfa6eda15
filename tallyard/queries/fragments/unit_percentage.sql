CASE WHEN sum(:value) OVER whole = 0 THEN 0 ELSE {{percentage :value / sum(:value) OVER whole}} END
