WITH cleaned AS {{cleaned_rows}}, listed AS {{numbered_plants}}, counted AS (
    SELECT (SELECT count(*) FROM cleaned) AS rows_before,
           (SELECT count(*) FROM cleaned JOIN listed USING (plant)) AS rows_after,
           (SELECT count(*) FROM cleaned ANTI JOIN listed USING (plant)) AS unmatched_rows
)
SELECT rows_before, rows_after,
       rows_before - rows_after AS rows_filtered,
       rows_after / nullif(rows_before, 0) * 100 AS match_rate,
       unmatched_rows,
       rows_after - rows_before + unmatched_rows AS extra_rows,
       (SELECT count(plant) FROM (SELECT plant FROM listed GROUP BY plant HAVING count(*) > 1))
           AS duplicated_plants
FROM counted
