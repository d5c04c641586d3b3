WITH cells AS (
    SELECT
        run_id, predictions,
        count(late) AS matched_trips,
        count(*) FILTER (NOT late AND NOT flagged) AS tn,
        count(*) FILTER (NOT late AND flagged) AS fp,
        count(*) FILTER (late AND NOT flagged) AS fn,
        count(*) FILTER (late AND flagged) AS tp
    FROM (SELECT run_id, count(*) AS predictions FROM past_predictions GROUP BY ALL)
    LEFT JOIN @matched_pairs USING (run_id)
    GROUP BY ALL
)
SELECT
    *,
    tp + fn AS actual_delays,
    tp + fp AS predicted_delays,
    coalesce((tp + tn) / nullif(matched_trips, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    100 * recall AS percent_found
FROM cells
