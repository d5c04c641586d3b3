SELECT
    band_no,
    count(late) AS matched_trips,
    count(*) FILTER (late) AS actual_delays,
    avg(delay_probability) AS mean_probability,
    avg(late::INT) AS observed_share
FROM range(10) bands(band_no)
LEFT JOIN @matched_pairs ON band_no = least(floor(10 * delay_probability), 9)
GROUP BY ALL
