-- The standard trips of the enclosing query's `reported_events`.
SELECT
    ingest_date, advertised_train_ident, trip_start_date,
    dep.signature AS location_signature_departure,
    arr.signature AS location_signature_arrival,
    dep.advertised AS departure_advertised,
    coalesce(dep.actual, dep.advertised) AS departure_actual,
    arr.advertised AS arrival_advertised,
    coalesce(arr.actual, arr.advertised) AS arrival_actual,
    date_diff('microsecond', arrival_advertised, arrival_actual) / 6e7 AS delay_minutes,
    round_even(date_diff('microsecond', departure_actual, arrival_actual) / 6e7, 0)::BIGINT AS duration_actual_minutes,
    @great_circle_km AS distance_km,
    canceled,
    dep.operator AS operator,
    dep.train_owner AS train_owner,
    dep.traffic AS trip_typeoftraffic,
    origin.official_location_name AS departure_station,
    destination.official_location_name AS arrival_station,
    destination.county_name AS end_station_county,
    dep.deviation AS deviation_description,
    hour(dep.advertised) AS start_hour,
    day(dep.advertised) AS start_day_of_month,
    month(dep.advertised) AS start_month,
    (isodow(dep.advertised) <= 5)::INT AS is_weekday,
    (arrival_actual > arrival_advertised + INTERVAL 359 SECOND)::INT AS is_delayed
FROM @complete_endpoints
LEFT JOIN @station_dimension origin
    ON origin.station_code = upper(regexp_replace(dep.signature, '[\t-\r\x{85}\p{Z}]', '', 'g'))
LEFT JOIN @station_dimension destination
    ON destination.station_code = upper(regexp_replace(arr.signature, '[\t-\r\x{85}\p{Z}]', '', 'g'))
