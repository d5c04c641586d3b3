SELECT
    date_trunc('hour', advertised_time_at_location) AS hour_start,
    count(DISTINCT event) AS events,
    count(DISTINCT event) FILTER (kind = 'departures') AS departures,
    count(DISTINCT event) FILTER (kind = 'arrivals') AS arrivals,
    count(DISTINCT event) FILTER (canceled) AS canceled_events
FROM (SELECT *, (activity_id, advertised_time_at_location) AS event FROM @classified_announcements)
WHERE advertised_time_at_location IS NOT NULL
GROUP BY ALL
