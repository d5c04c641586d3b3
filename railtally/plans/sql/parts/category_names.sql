-- The names of the seven category columns.
[
    'location_signature_departure', 'location_signature_arrival', 'operator', 'train_owner', 'trip_typeoftraffic',
    'departure_station', 'arrival_station'
]
