-- First departure and last arrival per landed day, train and date of the enclosing query's `reported_events`.
WITH stops AS (
    SELECT *, advertised_time_at_location::DATE AS trip_start_date, {
        advertised: advertised_time_at_location,
        actual: time_at_location_with_seconds,
        canceled: coalesce(canceled, false),
        operator: operator,
        signature: location_signature,
        train_owner: train_owner,
        traffic: type_of_traffic[1].code,
        deviation: deviation[1].description
    } AS stop
    FROM reported_events
), placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY ingest_date, advertised_train_ident, trip_start_date
        ORDER BY
            stop.advertised, activity_id NULLS LAST, stop.actual NULLS FIRST, stop.canceled,
            if(kind = 'departures', stop.operator, NULL) NULLS FIRST, stop.signature NULLS FIRST,
            stop.train_owner NULLS FIRST, stop.traffic NULLS FIRST, stop.deviation NULLS FIRST
    ) AS place
    FROM stops
)
SELECT
    ingest_date, advertised_train_ident, trip_start_date,
    arg_min(stop, place) FILTER (kind = 'departures') AS dep,
    arg_max(stop, place) FILTER (kind = 'arrivals') AS arr,
    count(*) AS announcement_rows
FROM placed
GROUP BY ALL
