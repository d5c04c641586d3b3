SELECT * EXCLUDE (ingest_date, missing), ingest_date
FROM (SELECT *, @trip_nulls AS missing FROM @build_daily_trips trip)
QUALIFY row_number() OVER (PARTITION BY advertised_train_ident, trip_start_date ORDER BY missing, ingest_date DESC) = 1
