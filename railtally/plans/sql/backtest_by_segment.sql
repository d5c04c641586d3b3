WITH latest AS (
    SELECT *
    FROM @matched_pairs
    QUALIFY run_id = max(run_id) OVER (PARTITION BY advertised_train_ident, trip.trip_start_date)
), segments AS (
    SELECT
        late, flagged,
        unnest(['operator', 'county', 'traffic_type']) AS dimension,
        unnest([trip.operator, trip.end_station_county, trip.trip_typeoftraffic]) AS group_value
    FROM latest
)
SELECT
    dimension, group_value,
    count(*) AS matched_trips,
    count(*) FILTER (NOT late AND NOT flagged) AS tn,
    count(*) FILTER (NOT late AND flagged) AS fp,
    count(*) FILTER (late AND NOT flagged) AS fn,
    count(*) FILTER (late AND flagged) AS tp,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM segments
GROUP BY dimension, group_value
