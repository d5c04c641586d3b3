WITH followed AS (
    SELECT
        s.snapshot_date, s.location_signature, s.document_id, s.record_no,
        CASE
            WHEN count(a.activity_id) = 0 THEN 'gone'
            WHEN bool_or(a.canceled) THEN 'canceled'
            WHEN bool_or(a.advertised_time_at_location IS NOT DISTINCT FROM s.advertised_time_at_location) THEN 'kept'
            ELSE 'retimed'
        END AS outcome
    FROM @dedup_planned_stops s
    LEFT JOIN announcements a ON a.activity_id = s.activity_id
    WHERE s.activity_id IS NOT NULL AND s.snapshot_date IN (SELECT ingest_date FROM announcements)
    GROUP BY ALL
)
SELECT
    snapshot_date, location_signature,
    count(*) AS planned_stops,
    count(*) FILTER (outcome = 'gone') AS gone_stops,
    count(*) FILTER (outcome = 'canceled') AS canceled_stops,
    count(*) FILTER (outcome = 'kept') AS kept_stops,
    count(*) FILTER (outcome = 'retimed') AS retimed_stops
FROM followed
GROUP BY ALL
