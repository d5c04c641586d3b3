WITH reported_events AS @classified_announcements
SELECT
    ingest_date, advertised_train_ident, trip_start_date,
    if(dep.actual IS NULL AND arr.actual IS NULL, 'canceled', 'main') AS output_name,
    canceled,
    dep.advertised AS departure_advertised,
    dep.actual AS departure_actual,
    arr.advertised AS arrival_advertised,
    arr.actual AS arrival_actual,
    date_diff('microsecond', arr.advertised, arr.actual) / 6e7 AS delay_minutes
FROM @complete_endpoints
