WITH cells AS (
    SELECT *, unnest(@history_number_names) AS column_b FROM (SELECT unnest(@history_number_names) AS column_a)
), measured AS (
    SELECT
        a.column_name AS column_a,
        b.column_name AS column_b,
        count(*) AS trips,
        if(count(DISTINCT a.amount) > 1 AND count(DISTINCT b.amount) > 1, corr(a.amount, b.amount), NULL) AS correlation
    FROM @history_numbers a
    JOIN @history_numbers b USING (trip)
    GROUP BY ALL
)
SELECT column_a, column_b, coalesce(trips, 0) AS pair_count, correlation, CASE WHEN column_b = 'is_delayed' THEN
    row_number() OVER (PARTITION BY column_b ORDER BY round(correlation, 9) DESC NULLS LAST, column_a)
END AS target_rank
FROM cells
LEFT JOIN measured USING (column_a, column_b)
WHERE 'delay_minutes' NOT IN (column_a, column_b)
