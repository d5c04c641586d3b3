WITH cells AS (
    SELECT
        is_delayed, delay_minutes,
        unnest(['overall', 'operator', 'county', 'hour', 'weekday', 'month']) AS dimension,
        unnest([
            'all', operator, end_station_county, start_hour::TEXT, (isodow(trip_start_date) - 1)::TEXT,
            start_month::TEXT
        ]) AS group_value
    FROM trip_history
)
SELECT
    dimension, group_value,
    count(*) AS trips,
    count(*) FILTER (is_delayed = 1) AS delayed_trips,
    1 - count(*) FILTER (is_delayed = 1) / count(*) AS punctuality,
    avg(delay_minutes) AS mean_delay_minutes
FROM cells
GROUP BY ALL
