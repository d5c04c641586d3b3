SELECT
    snapshot_date,
    count(*) AS trips,
    count(*) FILTER (any_canceled = 1) / count(*) AS canceled_share,
    min(duration_minutes) AS min_duration,
    median(duration_minutes) AS median_duration,
    max(duration_minutes) AS max_duration,
    count(distance_km) / count(*) AS distance_share
FROM planned_trips
GROUP BY ALL
