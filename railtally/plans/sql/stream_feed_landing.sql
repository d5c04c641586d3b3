SELECT
    ingest_date, kind, fetched_at,
    count(*) AS stored_records,
    count(DISTINCT advertised_train_ident) AS trains,
    count(time_at_location_with_seconds) AS with_actual_time
FROM @newest_feed_records
GROUP BY ALL
