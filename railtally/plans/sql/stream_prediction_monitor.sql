SELECT
    trip.trip_start_date,
    count(*) AS matched_trips,
    count(*) FILTER (NOT late AND NOT flagged) AS tn,
    count(*) FILTER (NOT late AND flagged) AS fp,
    count(*) FILTER (late AND NOT flagged) AS fn,
    count(*) FILTER (late AND flagged) AS tp,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM @matched_pairs
GROUP BY trip.trip_start_date
