WITH versions AS (
    SELECT ingest_date, fetched_at, activity_id, list_sort(list(DISTINCT json_array(
        advertised_time_at_location, estimated_time_at_location, time_at_location_with_seconds, canceled
    )::TEXT)) AS seen
    FROM (FROM announcements UNION ALL BY NAME FROM announcement_refetches)
    GROUP BY ALL
), comparisons AS (
    SELECT *, lag(fetched_at) OVER (PARTITION BY ingest_date ORDER BY fetched_at) AS previous_fetched_at
    FROM (SELECT DISTINCT ingest_date, fetched_at FROM announcement_refetches)
), newer AS (
    SELECT c.*, activity_id, seen AS new_seen FROM comparisons c JOIN versions USING (ingest_date, fetched_at)
), older AS (
    SELECT c.*, activity_id, seen AS old_seen
    FROM comparisons c
    JOIN versions v ON v.ingest_date = c.ingest_date AND v.fetched_at IS NOT DISTINCT FROM c.previous_fetched_at
)
SELECT
    ingest_date, fetched_at,
    coalesce(newer.previous_fetched_at, older.previous_fetched_at) AS previous_fetched_at,
    count(*) FILTER (old_seen IS NULL) AS added,
    count(*) FILTER (new_seen IS NULL) AS removed,
    count(*) FILTER (new_seen <> old_seen) AS changed,
    count(*) FILTER (new_seen = old_seen) AS unchanged
FROM newer
FULL JOIN older USING (ingest_date, fetched_at, activity_id)
GROUP BY ALL
