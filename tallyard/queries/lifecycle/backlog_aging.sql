SELECT agent, category, count(*) AS open_items,
       count(*) FILTER (age <= 7) AS age_0_7,
       count(*) FILTER (age BETWEEN 8 AND 30) AS age_8_30,
       count(*) FILTER (age BETWEEN 31 AND 90) AS age_31_90,
       count(*) FILTER (age > 90) AS age_over_90,
       max(age) AS max_age
FROM (
    SELECT *, (SELECT max({{serial_date start_date}}) FROM incidents) - {{serial_date start_date}} AS age
    FROM {{current_items}}
    WHERE {{usable start_date}} IS NOT NULL AND {{usable end_date}} IS NULL
)
GROUP BY ALL
