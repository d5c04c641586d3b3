-- The names of the numeric history columns.
[
    'delay_minutes', 'duration_actual_minutes', 'distance_km', 'start_hour', 'start_day_of_month', 'start_month',
    'is_weekday', 'is_delayed'
]
