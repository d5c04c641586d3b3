-- One planned stop per snapshot, source and event id.
SELECT *
FROM @normalize_planned_stops
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, source, activity_id
    ORDER BY advertised_time_at_location NULLS LAST, document_id, record_no
) = 1
