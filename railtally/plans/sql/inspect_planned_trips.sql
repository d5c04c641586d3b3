WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM planned_trips) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows
), declared AS (
    SELECT column_name, row_number() OVER () AS column_no, column_type FROM (DESCRIBE planned_trips)
)
SELECT
    column_name, column_no,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type)
    END AS data_type,
    (SELECT count(*) FROM planned_trips) AS total_rows,
    (SELECT count(*) FROM planned_trips) - filled_rows AS null_rows,
    filled_rows
FROM declared
JOIN filled USING (column_name)
