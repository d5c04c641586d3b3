SELECT
    advertised_train_ident, trip_start_date,
    coalesce(start_hour IN (7, 8, 9, 16, 17, 18), false)::INT AS is_rush_hour,
    minute(departure_advertised) AS start_minute,
    day(departure_advertised) AS departure_day_of_month,
    date_diff('microsecond', departure_advertised, arrival_advertised) / 6e7 AS planned_duration_min,
    coalesce(delay_minutes >= 6, false)::INT AS is_delayed_6min
FROM trip_history
