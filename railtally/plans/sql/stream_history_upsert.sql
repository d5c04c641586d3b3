SELECT * EXCLUDE (missing)
FROM (SELECT *, @trip_nulls AS missing FROM @day_file_rows trip)
QUALIFY row_number() OVER (PARTITION BY advertised_train_ident, trip_start_date ORDER BY missing, file_name DESC) = 1
