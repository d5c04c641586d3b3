SELECT
    * EXCLUDE (trip, late, flagged),
    trip.operator AS actual_operator,
    trip.train_owner AS actual_train_owner,
    trip.departure_station AS actual_departure_station,
    trip.arrival_station AS actual_arrival_station,
    trip.trip_typeoftraffic, trip.end_station_county, trip.delay_minutes, trip.is_delayed,
    late::INT AS is_delayed_actual,
    (late = flagged)::INT AS is_correct
FROM @matched_pairs
