SELECT DISTINCT ON (id) *
FROM incidents
WHERE id IS NOT NULL
ORDER BY report_month DESC, extracted_at DESC, COLUMNS(*) DESC NULLS LAST
