WITH sources AS (
    SELECT source, first(snapshot_date ORDER BY modified_at DESC, snapshot_date DESC) AS saved_last
    FROM planned_documents
    GROUP BY ALL
), targets AS (
    SELECT *, unnest((
        SELECT generate_series(min(snapshot_date), max(snapshot_date) + 1, INTERVAL 1 DAY) FROM planned_documents
    ))::DATE AS target_date
    FROM sources
), checked AS (
    SELECT *, NOT EXISTS (
        FROM planned_documents d WHERE d.source = t.source AND d.snapshot_date = t.target_date
    ) AS is_fallback
    FROM targets t
)
SELECT target_date, c.source, snapshot_date AS chosen_date, is_fallback, documents, total_records, last_modified
FROM checked c
JOIN @snapshot_sizes s ON s.source = c.source AND s.snapshot_date = if(is_fallback, saved_last, target_date)
