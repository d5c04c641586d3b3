-- Documents and records per date and source.
SELECT
    snapshot_date, source,
    count(*) AS documents,
    coalesce(sum(len(@body_records)), 0)::BIGINT AS total_records,
    max(modified_at) AS last_modified
FROM planned_documents
GROUP BY ALL
