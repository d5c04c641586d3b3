SELECT
    operator,
    count(*) AS trips,
    count(*) FILTER (is_delayed = 1) AS delayed_trips,
    1 - count(*) FILTER (is_delayed = 1) / count(*) AS punctuality,
    avg(delay_minutes) AS mean_delay_minutes
FROM @build_daily_trips
GROUP BY ALL
