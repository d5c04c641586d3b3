WITH dated AS (
    SELECT *, timezone('Europe/Stockholm', timezone('UTC', max(modified_at) OVER ()))::DATE + 1 AS tomorrow
    FROM planned_documents
), chosen AS (
    SELECT document_id, tomorrow, source, body
    FROM dated
    QUALIFY snapshot_date = first(snapshot_date) OVER (
        PARTITION BY source ORDER BY snapshot_date = tomorrow DESC, modified_at DESC, snapshot_date DESC
    )
)
SELECT *
FROM (
    WITH planned_documents AS (SELECT *, tomorrow AS snapshot_date FROM chosen)
    SELECT * FROM @curate_planned_trips
)
