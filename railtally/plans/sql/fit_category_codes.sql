WITH seen AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code
    FROM (SELECT DISTINCT column_name, category FROM @history_categories WHERE category IS NOT NULL)
), added AS (
    SELECT column_name, 'UNKNOWN', count(category)
    FROM (SELECT unnest(@category_names) AS column_name)
    LEFT JOIN seen USING (column_name)
    GROUP BY column_name
    HAVING count(*) FILTER (category = 'UNKNOWN') = 0
)
SELECT c.*, count(t.advertised_train_ident) AS trips
FROM (FROM seen UNION ALL FROM added) c
LEFT JOIN @history_categories t ON t.column_name = c.column_name AND coalesce(t.category, 'UNKNOWN') = c.category
GROUP BY ALL
