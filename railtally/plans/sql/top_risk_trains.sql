SELECT
    run_id,
    row_number() OVER (
        PARTITION BY run_id
        ORDER BY
            delay_probability DESC, advertised_train_ident, start_planned, departure_station, arrival_station,
            operator, train_owner, p.distance_km
    ) AS risk_rank,
    advertised_train_ident, start_planned, departure_station, arrival_station, operator, train_owner,
    round_even(distance_km, 0) AS distance_km,
    round_even(100 * delay_probability, 1) AS risk_percent
FROM past_predictions p
WHERE predicted_delay = 1
QUALIFY risk_rank <= 15
