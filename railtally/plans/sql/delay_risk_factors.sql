WITH bands AS (
    SELECT
        (floor(distance_km / 100) * 100)::BIGINT AS distance_band_km, start_hour, is_weekday,
        count(*) AS trips,
        count(*) FILTER (is_delayed = 1) AS delayed_trips
    FROM trip_history
    GROUP BY ALL
)
SELECT
    *,
    delayed_trips / trips AS delayed_share,
    delayed_share / nullif(sum(delayed_trips) OVER () / sum(trips) OVER (), 0) AS relative_risk
FROM bands
