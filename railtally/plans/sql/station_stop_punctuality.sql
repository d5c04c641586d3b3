WITH calls AS (
    SELECT
        advertised_train_ident,
        upper(regexp_replace(location_signature, '[\t-\r\x{85}\p{Z}]', '', 'g')) AS station_code,
        advertised_time_at_location,
        bool_or(canceled) IS TRUE AS called_off,
        max(date_diff('microsecond', advertised_time_at_location, time_at_location_with_seconds)) / 1e6 AS late_by
    FROM @classified_announcements
    WHERE kind = 'arrivals' AND advertised_train_ident IS NOT NULL AND location_signature IS NOT NULL
        AND advertised_time_at_location IS NOT NULL
    GROUP BY ALL
)
SELECT
    station_code,
    count(*) AS calls,
    count(*) FILTER (called_off) AS canceled_calls,
    count(late_by) FILTER (NOT called_off) AS measured_calls,
    count(*) FILTER (NOT called_off AND late_by > 359) AS delayed_calls,
    1 - delayed_calls / nullif(measured_calls, 0) AS punctuality,
    avg(late_by / 60) FILTER (NOT called_off) AS mean_delay_minutes
FROM calls
GROUP BY station_code
