SELECT
    destination_code AS station_code, official_location_name, county_name, latitude, longitude,
    count(*) AS trips,
    count(*) FILTER (is_delayed = 1) AS delayed_trips,
    1 - count(*) FILTER (is_delayed = 1) / count(*) AS punctuality,
    avg(delay_minutes) AS mean_delay_minutes
FROM @routed_trips
LEFT JOIN @station_dimension s ON s.station_code = destination_code
GROUP BY ALL
