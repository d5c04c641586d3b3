WITH sizes AS (
    SELECT
        source,
        (SELECT count(*) FROM @normalize_planned_stops n WHERE n.source = s.source) AS records,
        (SELECT count(*) FROM @stops_by_id i WHERE i.source = s.source) AS ids,
        (SELECT count(*) FROM @dedup_planned_stops d WHERE d.source = s.source) AS kept
    FROM (VALUES ('arrivals'), ('departures')) s(source)
), stages AS (
    SELECT source, 'activity_id' AS stage, records AS rows_before, ids AS rows_after FROM sizes
    UNION ALL
    SELECT source, 'stop_event', ids, kept FROM sizes
    UNION ALL
    SELECT 'daily_trips', 'trip_key', count(*), count(DISTINCT (advertised_train_ident, trip_start_date))
    FROM @day_file_rows
)
SELECT *, rows_before - rows_after AS rows_removed, 100 * rows_removed / nullif(rows_before, 0) AS percent_removed
FROM stages
