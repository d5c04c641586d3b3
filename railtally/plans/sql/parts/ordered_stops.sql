-- Planned stops with their trip's date and their place in the trip.
SELECT *, advertised_time_at_location::DATE AS service_date, row_number() OVER (
    PARTITION BY snapshot_date, advertised_train_ident, advertised_time_at_location::DATE
    ORDER BY advertised_time_at_location, activity_id NULLS LAST, source
) AS place
FROM @dedup_planned_stops
