-- Every timetable record as JSON, with its position and its advertised time.
WITH listed AS (
    SELECT document_id, snapshot_date, source, @body_records AS records FROM planned_documents
), records AS (
    SELECT document_id, unnest(range(len(records))) AS record_no, snapshot_date, source, unnest(records) AS r
    FROM listed
), texts AS (
    SELECT *, json_extract_string(r, ['AdvertisedTimeAtLocation']) AS time_texts FROM records
)
SELECT *, list_extract(@utc_times, 1) AS advertised FROM texts
