WITH trip_categories AS @history_categories
SELECT
    advertised_train_ident, trip_start_date,
    coalesce(distance_km, 0) AS distance_km,
    coalesce(start_hour, 0) AS start_hour,
    coalesce(start_day_of_month, 0) AS start_day_of_month,
    coalesce(start_month, 0) AS start_month,
    coalesce(is_weekday, 0) AS is_weekday,
    coalesce(start_hour IN (7, 8, 9, 16, 17, 18), false)::INT AS is_rush_hour,
    max(code) FILTER (column_name = 'location_signature_departure') AS location_signature_departure_encoded,
    max(code) FILTER (column_name = 'location_signature_arrival') AS location_signature_arrival_encoded,
    max(code) FILTER (column_name = 'operator') AS operator_encoded,
    max(code) FILTER (column_name = 'train_owner') AS train_owner_encoded,
    max(code) FILTER (column_name = 'trip_typeoftraffic') AS trip_typeoftraffic_encoded,
    max(code) FILTER (column_name = 'departure_station') AS departure_station_encoded,
    max(code) FILTER (column_name = 'arrival_station') AS arrival_station_encoded,
    coalesce(delay_minutes >= 6, false)::INT AS label
FROM @coded_categories
GROUP BY ALL
