SELECT
    station_code, official_location_name, county_name, latitude, longitude,
    count(*) OVER (PARTITION BY station_code) AS register_rows
FROM @register_entries
QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY row_no) = 1
