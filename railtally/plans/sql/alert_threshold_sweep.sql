WITH tried AS (
    SELECT *, delay_probability > threshold_percent / 100 AS flagged
    FROM (SELECT late, delay_probability, unnest(range(101)) AS threshold_percent FROM @matched_pairs)
), cells AS (
    SELECT
        threshold_percent,
        count(*) FILTER (NOT late AND NOT flagged) AS tn,
        count(*) FILTER (NOT late AND flagged) AS fp,
        count(*) FILTER (late AND NOT flagged) AS fn,
        count(*) FILTER (late AND flagged) AS tp
    FROM range(101) thresholds(threshold_percent)
    LEFT JOIN tried USING (threshold_percent)
    GROUP BY ALL
)
SELECT
    *,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    row_number() OVER (ORDER BY f1 DESC, threshold_percent) = 1 AS is_best
FROM cells
