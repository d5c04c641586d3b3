WITH figures AS (
    UNPIVOT (SELECT [count(*) - count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM trip_history)
    ON COLUMNS(*) INTO NAME column_name VALUE counts
), ranked AS (
    SELECT
        column_name,
        counts[1] AS null_rows,
        counts[2] + sign(counts[1]) AS distinct_values,
        row_number() OVER (ORDER BY counts[2] + sign(counts[1]), column_name) AS variety_rank
    FROM figures
)
SELECT *, variety_rank <= 10 AS in_lowest_ten, variety_rank > 14 AS in_highest_ten FROM ranked
