SELECT
    count(*) AS trips,
    min(trip_start_date) AS first_date,
    max(trip_start_date) AS last_date,
    count(DISTINCT trip_start_date) AS distinct_days,
    count(DISTINCT advertised_train_ident) AS distinct_trains,
    count(*) FILTER (is_delayed = 1) AS delayed_trips,
    coalesce(100 * delayed_trips / nullif(trips, 0), 0) AS delayed_percent
FROM trip_history
