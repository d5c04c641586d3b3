WITH points AS (
    SELECT DISTINCT
        delay_probability AS threshold,
        count(*) FILTER (late) OVER (ORDER BY delay_probability DESC) AS tp,
        count(*) FILTER (NOT late) OVER (ORDER BY delay_probability DESC) AS fp
    FROM @matched_pairs
), rates AS (
    SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr FROM points
), strips AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER falling) * (tpr + lag(tpr, 1, 0) OVER falling) / 2 AS area
    FROM rates
    WINDOW falling AS (ORDER BY threshold DESC)
)
SELECT * EXCLUDE (area), sum(area) OVER () AS roc_auc FROM strips
