SELECT row_number() OVER (ORDER BY trip_start_date, advertised_train_ident) AS preview_no, *
FROM trip_history
QUALIFY preview_no <= 10
