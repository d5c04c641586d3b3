WITH trip_categories AS @planned_categories
SELECT
    snapshot_date, advertised_train_ident, service_date,
    coalesce(distance_km, 0) AS distance_km,
    start_hour,
    day(start_planned) AS start_day_of_month,
    start_month, is_weekday,
    (start_hour IN (7, 8, 9, 16, 17, 18))::INT AS is_rush_hour,
    max(code) FILTER (column_name = 'location_signature_departure') AS location_signature_departure_encoded,
    max(code) FILTER (column_name = 'location_signature_arrival') AS location_signature_arrival_encoded,
    max(code) FILTER (column_name = 'operator') AS operator_encoded,
    max(code) FILTER (column_name = 'train_owner') AS train_owner_encoded,
    max(code) FILTER (column_name = 'trip_typeoftraffic') AS trip_typeoftraffic_encoded,
    max(code) FILTER (column_name = 'departure_station') AS departure_station_encoded,
    max(code) FILTER (column_name = 'arrival_station') AS arrival_station_encoded
FROM @coded_categories
GROUP BY ALL
