WITH reported_events AS @classified_announcements
SELECT
    ingest_date,
    CASE
        WHEN advertised_train_ident IS NULL OR trip_start_date IS NULL THEN 'no_key'
        WHEN dep IS NULL THEN 'no_departure'
        WHEN arr IS NULL THEN 'no_arrival'
        WHEN dep.canceled OR arr.canceled THEN 'canceled_trip'
        WHEN dep.actual IS NULL OR arr.actual IS NULL THEN 'no_actual_time'
        ELSE 'trip'
    END AS outcome,
    count(*) AS group_count,
    sum(announcement_rows)::BIGINT AS announcement_rows
FROM @endpoints_of_events
GROUP BY ALL
