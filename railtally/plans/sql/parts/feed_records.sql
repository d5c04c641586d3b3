-- Every record of a successful response, typed.
WITH records AS (
    SELECT fetched_at, ingest_date, window_hour, unnest(@body_records) AS r
    FROM feed_responses
    WHERE http_status = 200
), texts AS (
    SELECT *, json_extract_string(
        r, ['AdvertisedTimeAtLocation', 'EstimatedTimeAtLocation', 'TimeAtLocationWithSeconds']
    ) AS time_texts
    FROM records
), timed AS (
    SELECT *, @utc_times AS times FROM texts
)
SELECT
    fetched_at, ingest_date, window_hour,
    r ->> 'ActivityId' AS activity_id,
    r ->> 'ActivityType' AS activity_type,
    r ->> 'AdvertisedTrainIdent' AS advertised_train_ident,
    times[1] AS advertised_time_at_location,
    times[2] AS estimated_time_at_location,
    times[3] AS time_at_location_with_seconds,
    r ->> 'LocationSignature' AS location_signature,
    [
        CASE WHEN p IS NOT NULL THEN {location_name: p.LocationName, priority: p.Priority, order_no: p."Order"} END
        FOR p IN from_json(r -> 'FromLocation', '[{"LocationName": "TEXT", "Priority": "INT", "Order": "INT"}]')
    ] AS from_location,
    [
        CASE WHEN p IS NOT NULL THEN {location_name: p.LocationName, priority: p.Priority, order_no: p."Order"} END
        FOR p IN from_json(r -> 'ToLocation', '[{"LocationName": "TEXT", "Priority": "INT", "Order": "INT"}]')
    ] AS to_location,
    r ->> 'InformationOwner' AS information_owner,
    r ->> 'TrainOwner' AS train_owner,
    (r ->> 'Canceled')::BOOLEAN AS canceled,
    r ->> 'Operator' AS operator,
    [
        CASE WHEN p IS NOT NULL THEN {code: p.Code, text: p.Text} END
        FOR p IN from_json(r -> 'TypeOfTraffic', '[{"Code": "TEXT", "Text": "TEXT"}]')
    ] AS type_of_traffic,
    [
        CASE WHEN p IS NOT NULL THEN {code: p.Code, description: p.Description} END
        FOR p IN from_json(r -> 'Deviation', '[{"Code": "TEXT", "Description": "TEXT"}]')
    ] AS deviation
FROM timed
