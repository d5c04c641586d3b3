WITH days AS (
    SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE AS ingest_date
    FROM announcements
), timed AS (
    SELECT *, hour(timezone('Europe/Stockholm', timezone('UTC', advertised_time_at_location))) AS local_hour
    FROM @classified_announcements
)
SELECT
    ingest_date, local_hour,
    count(activity_id) FILTER (kind = 'departures') AS departures,
    count(activity_id) FILTER (kind = 'arrivals') AS arrivals,
    count(activity_id) FILTER (kind IS NULL) AS other_rows,
    count(activity_id) AS total_rows,
    (sum(count(activity_id)) OVER (PARTITION BY ingest_date))::BIGINT AS day_rows
FROM (SELECT ingest_date, unnest(range(24)) AS local_hour FROM days)
LEFT JOIN timed USING (ingest_date, local_hour)
GROUP BY ingest_date, local_hour
