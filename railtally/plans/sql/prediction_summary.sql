SELECT
    run_id,
    count(*) AS predictions,
    count(*) FILTER (predicted_delay = 1) AS predicted_late,
    predictions - predicted_late AS predicted_on_time,
    100 * predicted_late / predictions AS percent_late,
    100 * predicted_on_time / predictions AS percent_on_time
FROM past_predictions
GROUP BY run_id
