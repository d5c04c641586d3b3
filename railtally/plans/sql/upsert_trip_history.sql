WITH candidates AS (
    SELECT *, @trip_nulls AS missing FROM @day_file_rows trip
    UNION ALL BY NAME
    SELECT *, @trip_nulls AS missing FROM trip_history trip
)
SELECT
    * EXCLUDE (file_name, missing),
    CASE
        WHEN file_name IS NULL THEN 'kept'
        WHEN bool_or(file_name IS NULL) OVER (PARTITION BY advertised_train_ident, trip_start_date) THEN 'replaced'
        ELSE 'inserted'
    END AS merge_action
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY advertised_train_ident, trip_start_date ORDER BY missing, file_name DESC NULLS LAST
) = 1
