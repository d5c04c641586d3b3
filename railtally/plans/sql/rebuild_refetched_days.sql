WITH earlier AS (
    SELECT ingest_date, advertised_train_ident, trip_start_date, to_json(t)::TEXT AS was FROM @build_daily_trips t
), later AS (
    SELECT ingest_date, advertised_train_ident, trip_start_date, to_json(t)::TEXT AS became FROM @stream_trip_refresh t
), paired AS (
    SELECT * FROM earlier FULL JOIN later USING (ingest_date, advertised_train_ident, trip_start_date)
), days AS (
    SELECT ingest_date, count(fetched_at) > 0 AS rebuilt
    FROM (FROM announcements UNION ALL BY NAME FROM announcement_refetches)
    GROUP BY ALL
)
SELECT
    ingest_date, rebuilt,
    count(was) AS trips_before,
    count(became) AS trips_after,
    count(became) FILTER (was IS NULL) AS added,
    count(was) FILTER (became IS NULL) AS removed,
    count(*) FILTER (was <> became) AS changed
FROM days
LEFT JOIN paired USING (ingest_date)
GROUP BY ALL
