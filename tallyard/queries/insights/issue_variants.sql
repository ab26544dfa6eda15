WITH texts AS (
    SELECT work_item_text AS text, count(*) AS n, count(*) * 500 >= sum(count(*)) OVER () AS is_common
    FROM {{clean_incidents}} WHERE length(work_item_text) >= 3 GROUP BY work_item_text
), grams AS (
    SELECT *, count(*) OVER (PARTITION BY text) AS size
    FROM (SELECT DISTINCT text, n, is_common, substr(text, start, 3) AS gram
          FROM (SELECT *, unnest(range(1, length(text) - 1)) AS start FROM texts))
)
SELECT rare.text AS variant, common.text AS issue,
       count(*) / (rare.size + common.size - count(*)) AS similarity,
       rare.n AS variant_rows, common.n AS issue_rows
FROM grams AS rare JOIN grams AS common USING (gram)
WHERE common.is_common AND NOT rare.is_common
GROUP BY rare.text, rare.size, rare.n, common.text, common.size, common.n
HAVING similarity >= 0.7
