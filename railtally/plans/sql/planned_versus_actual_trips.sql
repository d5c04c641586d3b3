WITH planned AS (
    SELECT advertised_train_ident, service_date AS trip_date, arg_max(start_planned, snapshot_date) AS start_planned
    FROM planned_trips
    WHERE advertised_train_ident IS NOT NULL
    GROUP BY advertised_train_ident, service_date
), actual AS (
    SELECT *, trip_start_date AS trip_date FROM @consolidate_trip_history
)
SELECT
    advertised_train_ident, trip_date,
    CASE
        WHEN trip_start_date IS NULL THEN 'not_reported'
        WHEN start_planned IS NULL THEN 'unplanned'
        WHEN canceled THEN 'canceled'
        WHEN departure_advertised <> start_planned THEN 'retimed'
        ELSE 'as_planned'
    END AS outcome,
    start_planned, departure_advertised,
    date_diff('microsecond', start_planned, departure_advertised) / 6e7 AS shift_minutes,
    delay_minutes
FROM planned
FULL JOIN actual USING (advertised_train_ident, trip_date)
WHERE start_planned IS NOT NULL OR timezone('Europe/Stockholm', timezone('UTC', departure_advertised))::DATE IN (
    SELECT snapshot_date FROM planned_trips
)
