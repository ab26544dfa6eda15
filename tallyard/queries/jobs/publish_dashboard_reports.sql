WITH detail AS MATERIALIZED {{report_detail}}, subsets AS (
    SELECT 'Resumen' AS table_name, * FROM detail
    UNION ALL SELECT 'APEX', * FROM detail WHERE task_text ILIKE '%apex%'
    UNION ALL SELECT 'COMMAND', * FROM detail WHERE task_text ILIKE '%command%'
), detail_cells AS (
    SELECT table_name, period, list_value(*COLUMNS(* EXCLUDE (table_name, period))) AS filled
    FROM (
        SELECT table_name, report_month AS period, count(COLUMNS(* EXCLUDE (table_name)))
        FROM subsets GROUP BY 1, 2
    )
), shareless AS (
    -- The only null cells of a summary are the shares of an agent none of whose rows has an id.
    SELECT report_month AS period, list(DISTINCT category) AS categories,
           least(count(DISTINCT (plant, category)), 3) AS top_pairs
    FROM detail GROUP BY report_month, agent HAVING count(id) = 0
), summary_gaps AS (
    SELECT period, 'Plants' AS table_name, 'Porcentaje' AS header, sum(top_pairs) AS gaps
    FROM shareless GROUP BY period
    UNION ALL
    SELECT period, 'Issues', header, count(*)
    FROM (SELECT period, unnest(list_append(categories, 'Total')) AS header FROM shareless)
    GROUP BY period, header
), layouts (table_name, names) AS (
    SELECT unnest(['Resumen', 'APEX', 'COMMAND']), map_keys({{expected_headers}}) || [
        'report_month', 'extracted_at', 'BILLING COORDINATORS', 'REGION', 'MARKET_NAME',
        'STRONGHOLD_coord', 'Category']
    UNION ALL SELECT 'Billing Coordinators', [
        'Billing_Coordinator', 'Average_Days_Spent', 'Tickets_Processed', 'Associated_Plants',
        'Main_Category', 'Category_Count', 'Category_Percentage', 'Issue', 'Occurrences']
    UNION ALL SELECT 'Plants', ['Biller', 'Plants', 'Category', 'Porcentaje', 'N-veces']
    UNION ALL SELECT 'Issues', [
        'Biller', 'Contract', 'Interface', 'Inventory', 'Pricing', 'STPO', 'Incomplete', 'Total']
    UNION ALL SELECT 'Inventory', [
        'Region', 'Plant', 'Biller', 'Ton', 'To', 'YD3', 'Ton%', 'To%', 'YD3%']
), headed AS (
    SELECT report_month AS period, table_name, row_count,
           CAST(generate_subscripts(names, 1) AS INTEGER) AS column_no, unnest(names) AS header
    FROM {{publish_monthly_reports}} JOIN layouts USING (table_name)
)
SELECT period AS report_month, table_name, column_no, header, row_count,
       CAST(coalesce(filled[column_no], row_count - coalesce(gaps, 0)) AS BIGINT) AS filled_cells
FROM headed
LEFT JOIN detail_cells USING (period, table_name)
LEFT JOIN summary_gaps USING (period, table_name, header)
