-- Each past trip once per category column.
SELECT *, unnest(@category_names) AS column_name, unnest([
    origin_code, destination_code, operator, train_owner, trip_typeoftraffic, departure_station, arrival_station
]) AS category
FROM @routed_trips
