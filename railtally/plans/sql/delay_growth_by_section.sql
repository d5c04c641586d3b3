WITH events AS (
    SELECT
        advertised_train_ident,
        kind,
        upper(regexp_replace(location_signature, '[\t-\r\x{85}\p{Z}]', '', 'g')) AS code,
        advertised_time_at_location AS advertised,
        bool_or(canceled) IS TRUE AS called_off,
        max(date_diff('microsecond', advertised_time_at_location, time_at_location_with_seconds)) AS late_by
    FROM @classified_announcements
    WHERE kind IS NOT NULL AND advertised_train_ident IS NOT NULL AND location_signature IS NOT NULL
        AND advertised_time_at_location IS NOT NULL
    GROUP BY ALL
),
neighbours AS (
    SELECT *, lead(events) OVER (PARTITION BY advertised_train_ident ORDER BY advertised, kind, code) AS later
    FROM events
),
pairs AS (
    SELECT *, CASE WHEN NOT called_off AND NOT later.called_off THEN later.late_by - late_by END AS gain
    FROM neighbours
)
SELECT
    code AS from_code,
    later.code AS to_code,
    count(*) AS passages,
    count(gain) AS measured_passages,
    avg(gain) / 6e7 AS mean_gain_minutes,
    sum(greatest(gain, 0)) / 6e7 AS minutes_lost,
    count(gain) FILTER (late_by <= 359e6 AND later.late_by > 359e6) AS became_delayed
FROM pairs
WHERE kind = 'departures' AND later.kind = 'arrivals' AND later.code != code
    AND later.advertised <= advertised + INTERVAL 6 HOUR
GROUP BY ALL
