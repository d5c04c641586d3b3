WITH answered AS (
    SELECT
        fetched_at, ingest_date, window_hour,
        count(*) AS responses,
        count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_responses,
        count(*) FILTER (http_status = 200 AND @body_records IS NULL) AS unreadable_responses
    FROM feed_responses
    GROUP BY ALL
), clocks AS (
    SELECT *, timezone('Europe/Stockholm', timezone('UTC', advertised_time_at_location)) AS clock FROM @feed_records
), counted AS (
    SELECT
        fetched_at, ingest_date, window_hour,
        count(*) AS total,
        count(*) FILTER (clock::DATE = ingest_date AND hour(clock) = window_hour) AS inside,
        count(*) FILTER (clock IS NULL) AS untimed
    FROM clocks
    GROUP BY ALL
)
SELECT
    answered.*,
    coalesce(total, 0) AS total_records,
    coalesce(inside, 0) AS in_window,
    coalesce(total - inside - untimed, 0) AS outside_window,
    coalesce(untimed, 0) AS without_time
FROM answered
LEFT JOIN counted USING (fetched_at, ingest_date, window_hour)
