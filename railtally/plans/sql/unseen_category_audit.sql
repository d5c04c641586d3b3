WITH checked AS (
    SELECT *, NOT EXISTS (
        FROM @history_categories h WHERE h.column_name = p.column_name AND h.category = p.category
    ) AS is_unknown
    FROM @planned_categories p
)
SELECT
    snapshot_date, column_name,
    count(*) AS trips,
    count(*) FILTER (category IS NULL) AS null_trips,
    count(category) FILTER (is_unknown) AS unseen_trips,
    count(DISTINCT category) FILTER (is_unknown) AS unseen_values,
    avg(is_unknown::INT) AS unknown_share
FROM checked
GROUP BY ALL
