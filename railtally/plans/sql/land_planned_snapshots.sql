WITH days AS (
    SELECT
        snapshot_date, source,
        timezone('UTC', timezone('Europe/Stockholm', snapshot_date::TIMESTAMP)) AS window_start,
        timezone('UTC', timezone('Europe/Stockholm', (snapshot_date + 1)::TIMESTAMP)) AS window_end,
        documents, total_records
    FROM @snapshot_sizes
)
SELECT d.*, count(advertised) AS stored_records, min(advertised) AS first_advertised, max(advertised) AS last_advertised
FROM days d
LEFT JOIN @planned_records r
    ON r.snapshot_date = d.snapshot_date AND r.source = d.source
    AND r.advertised > d.window_start AND r.advertised < d.window_end
GROUP BY ALL
