WITH taken AS (
    SELECT * FROM {{report_detail}} WHERE sold_to_party IS NOT NULL AND id IS NOT NULL
), customers AS (
    SELECT category, sold_to_party,
           count(DISTINCT id) AS work_items, count(DISTINCT plant) AS plant_count
    FROM taken GROUP BY ALL
), usual_names AS (
    SELECT category, sold_to_party, customer_name
    FROM taken WHERE customer_name IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY category, sold_to_party ORDER BY count(*) DESC, customer_name) = 1
)
SELECT category, sold_to_party,
       CAST(row_number() OVER (PARTITION BY category ORDER BY work_items DESC, sold_to_party)
            AS INTEGER) AS place,
       customer_name, work_items, plant_count
FROM customers LEFT JOIN usual_names USING (category, sold_to_party)
QUALIFY place <= 10
