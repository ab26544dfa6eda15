WITH stages (stage_no, stage, rows_out) AS (
    SELECT 1, 'loaded', count(*) FROM incidents
    UNION ALL SELECT 2, 'cleaned', count(*) FROM {{clean_incidents}}
    UNION ALL SELECT 3, 'joined', count(*) FROM {{cleaned_rows}} JOIN {{numbered_plants}} USING (plant)
    UNION ALL SELECT 4, 'allowed', count(*) FROM {{report_detail}}
)
SELECT *, coalesce(lag(rows_out) OVER (ORDER BY stage_no) - rows_out, 0) AS rows_removed FROM stages
