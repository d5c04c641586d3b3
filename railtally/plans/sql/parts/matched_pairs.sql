-- Each prediction with each `trip` that it matches.
SELECT p.*, trip, coalesce(trip.delay_minutes >= 6, false) AS late, p.predicted_delay = 1 AS flagged
FROM past_predictions p
JOIN trip_history trip
    ON trip.advertised_train_ident = p.advertised_train_ident AND trip.departure_advertised = p.start_planned
