WITH night AS (
    SELECT max(fetched_at)::DATE AS as_of FROM feed_responses
), landed AS (
    SELECT * EXCLUDE (kind) FROM @land_announcement_feed WHERE (FROM night) - ingest_date IN (1, 2)
), stored AS (
    SELECT *
    FROM @planned_records
    JOIN @land_planned_snapshots USING (snapshot_date, source)
    WHERE snapshot_date = (FROM night) + 1 AND advertised > window_start AND advertised < window_end
), built AS (
    WITH announcements AS (FROM landed)
    SELECT *, strftime(ingest_date, 'trips_combined_%Y%m%d.parquet') AS file_name FROM @build_daily_trips
), curated AS (
    WITH planned_documents AS (
        SELECT
            document_id, snapshot_date, source,
            to_json({RESPONSE: {RESULT: [{TrainAnnouncement: list(r ORDER BY record_no)}]}})::TEXT AS body
        FROM stored
        GROUP BY document_id, snapshot_date, source
    )
    SELECT * FROM @curate_planned_trips
), combined AS (
    SELECT advertised_train_ident, trip_start_date FROM built
    UNION
    SELECT advertised_train_ident, trip_start_date
    FROM @day_file_rows
    WHERE file_name NOT IN (SELECT file_name FROM built)
), steps AS (
    SELECT *, coalesce(bool_or(written = 0) OVER earlier, false) AS is_cut_off
    FROM (
        SELECT 1 AS step_no, 'fetch' AS step_name, count(*) AS written FROM landed
        UNION ALL SELECT 2, 'fetch_planned', count(*) FROM stored
        UNION ALL SELECT 3, 'process', count(*) FROM built
        UNION ALL SELECT 4, 'transform_planned', count(*) FROM curated
        UNION ALL SELECT 5, 'combine', count(*) FROM combined
    )
    WINDOW earlier AS (ORDER BY step_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    step_no, step_name,
    (FROM night) AS as_of,
    CASE WHEN is_cut_off THEN 'not_run' WHEN written = 0 THEN 'failed' ELSE 'ok' END AS status,
    if(is_cut_off, NULL, written) AS rows_written
FROM steps
