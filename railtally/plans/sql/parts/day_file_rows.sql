-- The rows of day files, without canceled files, the total and strays.
SELECT *
FROM daily_trips
WHERE starts_with(file_name, 'trips_combined_') AND ends_with(file_name, '.parquet')
    AND NOT contains(file_name, '_canceled') AND file_name <> 'trips_combined_total.parquet'
