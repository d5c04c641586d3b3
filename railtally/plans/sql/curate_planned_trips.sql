WITH positions AS (
    SELECT
        upper(regexp_replace(location_signature, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS code,
        last(latitude ORDER BY row_no) AS latitude,
        last(longitude ORDER BY row_no) AS longitude
    FROM @register_entries
    WHERE geometry IS NOT NULL
    GROUP BY ALL
)
SELECT
    e.snapshot_date, e.advertised_train_ident, e.service_date, e.service_date AS trip_date,
    start_planned, end_planned, duration_minutes, start_station, end_station,
    stops_count, through_stations, any_canceled, operator, train_owner, from_locations, to_locations,
    start_operator, start_owner, start_typeoftraffic, start_deviation,
    start_hour, start_weekday, start_month, is_weekday,
    round(@great_circle_km, 3) AS distance_km
FROM @planned_trip_endpoints e
JOIN @planned_route_paths p
    ON p.snapshot_date = e.snapshot_date AND p.service_date = e.service_date
    AND p.advertised_train_ident IS NOT DISTINCT FROM e.advertised_train_ident
LEFT JOIN positions origin ON origin.code = upper(start_station)
LEFT JOIN positions destination ON destination.code = upper(end_station)
WHERE duration_minutes BETWEEN 0 AND 1500
