SELECT d.ingest_date, w.kind, d.fetched_at, d.* EXCLUDE (ingest_date, fetched_at)
FROM (FROM announcements UNION ALL BY NAME FROM announcement_refetches) d
JOIN @activity_words w ON lower(d.activity_type) = w.word
QUALIFY rank() OVER (PARTITION BY ingest_date, kind ORDER BY fetched_at DESC NULLS LAST) = 1
