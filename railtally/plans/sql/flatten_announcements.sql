SELECT
    ingest_date, kind,
    * EXCLUDE (ingest_date, kind, from_location, to_location, type_of_traffic, deviation),
    from_location[1].location_name AS from_location_location_name,
    from_location[1].priority AS from_location_priority,
    from_location[1].order_no AS from_location_order_no,
    to_location[1].location_name AS to_location_location_name,
    to_location[1].priority AS to_location_priority,
    to_location[1].order_no AS to_location_order_no,
    type_of_traffic[1].code AS type_of_traffic_code,
    type_of_traffic[1].text AS type_of_traffic_text,
    deviation[1].code AS deviation_code,
    deviation[1].description AS deviation_description,
    type_of_traffic[1].code AS trip_typeoftraffic
FROM @classified_announcements
