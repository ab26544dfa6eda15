-- The scorecard per period and owner of the given detail rows.
WITH totals AS (
    SELECT period, owner, count(*) AS all_rows, sum({{whole_days}}) / count(*) AS avg_days_spent,
           count(DISTINCT id) AS tickets_processed, count(DISTINCT plant) AS associated_plants
    FROM :value GROUP BY ALL
), main AS (
    SELECT period, owner, category, count(*) AS n
    FROM :value WHERE category <> 'Inventory' GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY period, owner ORDER BY n DESC, category) = 1
), leading_text AS (
    SELECT period, owner, category, work_item_text, count(*) AS occurrences
    FROM :value WHERE work_item_text IS NOT NULL GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (
        PARTITION BY period, owner, category ORDER BY occurrences DESC, work_item_text) = 1
)
SELECT period, owner, avg_days_spent, tickets_processed, associated_plants,
       coalesce(category, 'No Category') AS main_category,
       coalesce(n, 0) AS category_count,
       {{percentage coalesce(n, 0) / all_rows}} || '%' AS category_pct,
       coalesce(work_item_text, 'Unknown') AS issue,
       coalesce(occurrences, 0) AS occurrences
FROM totals
LEFT JOIN main USING (period, owner)
LEFT JOIN leading_text USING (period, owner, category)
