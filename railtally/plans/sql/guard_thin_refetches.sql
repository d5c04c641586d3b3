WITH RECURSIVE sizes AS (
    SELECT
        ingest_date, fetched_at,
        count(*) AS new_rows,
        row_number() OVER (PARTITION BY ingest_date ORDER BY fetched_at) AS turn
    FROM announcement_refetches
    GROUP BY ingest_date, fetched_at
), vetted AS (
    SELECT s.*, (SELECT count(*) FROM announcements a WHERE a.ingest_date = s.ingest_date) AS stored_rows
    FROM sizes s
    WHERE turn = 1
    UNION ALL
    SELECT s.*, if(2 * j.new_rows >= j.stored_rows, j.new_rows, j.stored_rows)
    FROM vetted j
    JOIN sizes s ON s.ingest_date = j.ingest_date AND s.turn = j.turn + 1
)
SELECT * EXCLUDE (turn), new_rows / nullif(stored_rows, 0) AS row_ratio, 2 * new_rows >= stored_rows AS accepted
FROM vetted
