-- The history with the cleaned codes of both ends.
SELECT
    *,
    upper(regexp_replace(location_signature_departure, '[\t-\r\x{85}\p{Z}]', '', 'g')) AS origin_code,
    upper(regexp_replace(location_signature_arrival, '[\t-\r\x{85}\p{Z}]', '', 'g')) AS destination_code
FROM trip_history
