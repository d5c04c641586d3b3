WITH calendar AS (
    SELECT end_station_county, unnest((
        SELECT generate_series(min(trip_start_date), max(trip_start_date), INTERVAL 1 DAY) FROM trip_history
    ))::DATE AS trip_start_date
    FROM (SELECT DISTINCT end_station_county FROM trip_history)
), daily AS (
    SELECT c.*, count(advertised_train_ident) AS trips, count(*) FILTER (is_delayed = 1) AS delayed_trips
    FROM calendar c
    LEFT JOIN trip_history t
        ON t.trip_start_date = c.trip_start_date AND t.end_station_county IS NOT DISTINCT FROM c.end_station_county
    GROUP BY ALL
)
SELECT
    *,
    1 - delayed_trips / nullif(trips, 0) AS punctuality,
    (sum(trips) OVER recent)::BIGINT AS trips_7d,
    1 - sum(delayed_trips) OVER recent / nullif(sum(trips) OVER recent, 0) AS punctuality_7d
FROM daily
WINDOW recent AS (PARTITION BY end_station_county ORDER BY trip_start_date RANGE INTERVAL 6 DAY PRECEDING)
