WITH stops AS (
    SELECT *, advertised_time_at_location AS due, row_number() OVER (
        PARTITION BY advertised_train_ident
        ORDER BY
            advertised_time_at_location, activity_id, ingest_date,
            time_at_location_with_seconds NULLS FIRST, location_signature NULLS FIRST
    ) AS place
    FROM @classified_announcements
    WHERE kind IS NOT NULL AND advertised_train_ident IS NOT NULL AND advertised_time_at_location IS NOT NULL
), marked AS (
    SELECT *, due > lag(due) OVER (PARTITION BY advertised_train_ident ORDER BY place) + INTERVAL 6 HOUR AS after_gap
    FROM stops
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY advertised_train_ident ORDER BY place) AS run_no
    FROM marked
)
SELECT
    advertised_train_ident,
    min(due) AS run_start,
    max(due) AS run_end,
    first(location_signature ORDER BY place) FILTER (kind = 'departures') AS origin,
    last(location_signature ORDER BY place) FILTER (kind = 'arrivals') AS destination,
    last(date_diff('microsecond', due, time_at_location_with_seconds) / 6e7 ORDER BY place)
        FILTER (kind = 'arrivals') AS delay_minutes,
    count(DISTINCT activity_id) AS events,
    count(DISTINCT (ingest_date, due::DATE)) AS fragments
FROM numbered
GROUP BY advertised_train_ident, run_no
