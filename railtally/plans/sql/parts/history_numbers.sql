-- Each numeric history column as rows of trip, name and value.
FROM (
    SELECT (advertised_train_ident, trip_start_date) AS trip, COLUMNS(@history_number_names)::DOUBLE
    FROM trip_history
) UNPIVOT (amount FOR column_name IN (COLUMNS(* EXCLUDE (trip))))
