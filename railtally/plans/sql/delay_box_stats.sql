WITH boxed AS (
    SELECT delay_minutes AS delay, quantile_cont(delay_minutes, [0.25, 0.5, 0.75]) OVER () AS box FROM trip_history
), fenced AS (
    SELECT *, box[1] - 1.5 * (box[3] - box[1]) AS low, box[3] + 1.5 * (box[3] - box[1]) AS high FROM boxed
)
SELECT
    count(delay) AS value_count,
    any_value(box[1]) AS q1,
    any_value(box[2]) AS median_delay,
    any_value(box[3]) AS q3,
    min(delay) FILTER (delay BETWEEN low AND high) AS lower_whisker,
    max(delay) FILTER (delay BETWEEN low AND high) AS upper_whisker,
    count(*) FILTER (delay < low) AS low_outliers,
    count(*) FILTER (delay > high) AS high_outliers
FROM fenced
