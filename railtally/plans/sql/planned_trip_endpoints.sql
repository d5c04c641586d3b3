WITH ends AS (
    SELECT
        snapshot_date, advertised_train_ident, service_date,
        coalesce(arg_min(stop, place) FILTER (source = 'departures'), arg_min(stop, place)) AS head,
        coalesce(arg_max(stop, place) FILTER (source = 'arrivals'), arg_max(stop, place)) AS tail
    FROM @ordered_stops stop
    GROUP BY ALL
)
SELECT
    snapshot_date, advertised_train_ident, service_date,
    head.advertised_time_at_location AS start_planned,
    tail.advertised_time_at_location AS end_planned,
    round_even(date_diff('microsecond', start_planned, end_planned) / 6e5, 0) / 100 AS duration_minutes,
    coalesce(
        head.location_signature,
        regexp_replace(split_part(head.from_locations, ',', 1), '[\t-\r\x{85}\p{Z}]+$', ''),
        '<UNKNOWN>'
    ) AS start_station,
    coalesce(
        tail.location_signature,
        regexp_replace(split_part(tail.to_locations, ',', 1), '[\t-\r\x{85}\p{Z}]+$', ''),
        '<UNKNOWN>'
    ) AS end_station,
    head.operator AS start_operator,
    head.train_owner AS start_owner,
    head.type_of_traffic AS start_typeoftraffic,
    head.deviation AS start_deviation,
    hour(start_planned) AS start_hour,
    isodow(start_planned) - 1 AS start_weekday,
    month(start_planned) AS start_month,
    (isodow(start_planned) <= 5)::INT AS is_weekday
FROM ends
