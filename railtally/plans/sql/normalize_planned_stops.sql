WITH fields AS (
    SELECT
        *,
        [
            regexp_replace(t, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
            FOR t IN json_extract_string(
                r, ['ActivityId', 'AdvertisedTrainIdent', 'LocationSignature', 'Operator', 'TrainOwner']
            )
        ] AS texts,
        list_transform(
            list_zip(
                json_extract(r, ['FromLocation', 'ToLocation', 'TypeOfTraffic', 'Deviation']),
                ['$.LocationName', '$.LocationName', '$.Text', '$.Description']
            ),
            lambda nested: list_transform(
                if(json_type(nested[1]) = 'ARRAY', json_extract(nested[1], '$[*]'), [nested[1]]),
                lambda item: regexp_replace(
                    json_extract_string(item, if(json_type(item) = 'OBJECT', nested[2], '$')),
                    '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
                )
            )
        ) AS label_lists
    FROM @planned_records
), joined AS (
    SELECT *, list_transform(label_lists, lambda labels: nullif(array_to_string(
        list_filter(labels, lambda label, place: label <> '' AND list_position(labels, label) = place), ','
    ), '')) AS labels
    FROM fields
)
SELECT
    document_id, record_no, snapshot_date, source,
    texts[1] AS activity_id,
    texts[2] AS advertised_train_ident,
    advertised AS advertised_time_at_location,
    upper(texts[3]) AS location_signature,
    labels[1] AS from_locations,
    labels[2] AS to_locations,
    texts[4] AS operator,
    texts[5] AS train_owner,
    coalesce((r ->> 'Canceled') = 'true', false)::INT AS canceled,
    labels[3] AS type_of_traffic,
    labels[4] AS deviation
FROM joined
