WITH cells AS (
    UNPIVOT (
        SELECT
            canceled::TEXT AS canceled, operator, train_owner, trip_typeoftraffic, end_station_county,
            deviation_description
        FROM trip_history
    ) ON COLUMNS(*) INTO NAME column_name VALUE column_value
)
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY trips DESC, column_value) AS value_rank
FROM (SELECT column_name, column_value, count(*) AS trips FROM cells GROUP BY ALL)
