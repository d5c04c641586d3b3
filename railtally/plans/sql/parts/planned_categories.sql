-- Each planned trip once per category column.
WITH coded AS (
    SELECT
        *,
        upper(regexp_replace(start_station, '[\t-\r\x{85}\p{Z}]', '', 'g')) AS origin_code,
        upper(regexp_replace(end_station, '[\t-\r\x{85}\p{Z}]', '', 'g')) AS destination_code
    FROM planned_trips
)
SELECT coded.*, unnest(@category_names) AS column_name, unnest([
    origin_code, destination_code, start_operator, start_owner, start_typeoftraffic,
    origin.official_location_name, destination.official_location_name
]) AS category
FROM coded
LEFT JOIN @station_dimension origin ON origin.station_code = origin_code
LEFT JOIN @station_dimension destination ON destination.station_code = destination_code
