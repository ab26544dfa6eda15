CASE WHEN :value BETWEEN 0 AND 132000 THEN :value END
