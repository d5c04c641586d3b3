SELECT
    station_code,
    CASE
        WHEN register_rows IS NULL THEN 'not_listed'
        WHEN official_location_name IS NULL THEN 'no_name'
        WHEN latitude IS NULL THEN 'no_position'
        WHEN county_name IS NULL THEN 'no_county'
    END AS gap,
    count(*) AS announcement_rows,
    count(DISTINCT advertised_train_ident) AS trains,
    count(DISTINCT location_signature) AS spellings,
    min(ingest_date) AS first_seen,
    max(ingest_date) AS last_seen
FROM (
    SELECT *, upper(regexp_replace(location_signature, '[\t-\r\x{85}\p{Z}]', '', 'g')) AS station_code
    FROM announcements
)
LEFT JOIN @station_dimension USING (station_code)
WHERE station_code IS NOT NULL AND gap IS NOT NULL
GROUP BY ALL
