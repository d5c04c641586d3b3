-- The departures and arrivals of each day's newest fetch that has any.
SELECT f.ingest_date, w.kind, f.* EXCLUDE (ingest_date, window_hour)
FROM @feed_records f
JOIN @activity_words w ON lower(f.activity_type) = w.word
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ingest_date, kind)
