SELECT *
FROM @stops_by_id
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, source, advertised_train_ident, location_signature, advertised_time_at_location
    ORDER BY activity_id NULLS LAST
) = 1
