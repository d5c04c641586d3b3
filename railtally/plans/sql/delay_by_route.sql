SELECT
    origin_code, destination_code,
    count(*) AS trips,
    count(*) FILTER (is_delayed = 1) AS delayed_trips,
    1 - count(*) FILTER (is_delayed = 1) / count(*) AS punctuality,
    avg(delay_minutes) AS mean_delay_minutes,
    median(delay_minutes) AS median_delay_minutes,
    max(delay_minutes) AS max_delay_minutes
FROM @routed_trips
WHERE origin_code IS NOT NULL AND destination_code IS NOT NULL
GROUP BY ALL
