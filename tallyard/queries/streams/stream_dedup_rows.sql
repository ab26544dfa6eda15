SELECT DISTINCT * EXCLUDE (report_month, extracted_at) FROM incidents
