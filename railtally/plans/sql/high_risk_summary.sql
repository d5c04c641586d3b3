WITH scores AS (
    SELECT *, delay_probability::TEXT::DECIMAL(19, 18) AS exact_score FROM past_predictions WHERE predicted_delay = 1
), compared AS (
    SELECT *, exact_score * count(*) OVER run > sum(exact_score) OVER run AS beats_mean
    FROM scores
    WINDOW run AS (PARTITION BY run_id)
)
SELECT
    run_id,
    count(*) AS high_risk_trips,
    avg(delay_probability) AS mean_probability,
    max(delay_probability) AS max_probability,
    count(*) FILTER (delay_probability > 0.8) AS above_80,
    count(*) FILTER (delay_probability > 0.9) AS above_90,
    count(*) FILTER (beats_mean) AS above_mean
FROM compared
GROUP BY ALL
