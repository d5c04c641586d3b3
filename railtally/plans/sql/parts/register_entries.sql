-- Register rows with their code and position.
WITH entries AS (
    SELECT
        *,
        upper(regexp_replace(location_signature, '[\t-\r\x{85}\p{Z}]', '', 'g')) AS station_code,
        regexp_extract(
            regexp_replace(geometry.wgs84, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'),
            'POINT ?\( ?([+-]?\d+(?:\.\d+)?) ([+-]?\d+(?:\.\d+)?) ?\)',
            ['east', 'north']
        ) AS point
    FROM station_info
    WHERE location_signature IS NOT NULL
)
SELECT *, try_cast(point.north AS DOUBLE) AS latitude, try_cast(point.east AS DOUBLE) AS longitude FROM entries
