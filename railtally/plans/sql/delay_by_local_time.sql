SELECT
    isodow(clock) - 1 AS local_weekday,
    hour(clock) AS local_hour,
    count(*) AS trips,
    count(*) FILTER (is_delayed = 1) AS delayed_trips,
    1 - count(*) FILTER (is_delayed = 1) / count(*) AS punctuality,
    avg(delay_minutes) AS mean_delay_minutes
FROM (SELECT *, timezone('Europe/Stockholm', timezone('UTC', departure_advertised)) AS clock FROM trip_history)
GROUP BY ALL
