SELECT
    column_name,
    count(amount) AS value_count,
    avg(amount) AS mean_value,
    stddev_samp(amount) AS std_value,
    min(amount) AS min_value,
    quantile_cont(amount, 0.25) AS p25,
    quantile_cont(amount, 0.5) AS p50,
    quantile_cont(amount, 0.75) AS p75,
    max(amount) AS max_value
FROM (SELECT unnest(@history_number_names) AS column_name)
LEFT JOIN @history_numbers USING (column_name)
GROUP BY ALL
