WITH counted AS (
    SELECT
        *,
        min(place) OVER (PARTITION BY trip, location_signature) AS first_visit,
        count(operator) OVER (PARTITION BY trip, operator) AS operator_votes,
        count(train_owner) OVER (PARTITION BY trip, train_owner) AS owner_votes,
        count(from_locations) OVER (PARTITION BY trip, from_locations) AS from_votes,
        count(to_locations) OVER (PARTITION BY trip, to_locations) AS to_votes
    FROM (SELECT *, (snapshot_date, advertised_train_ident, service_date) AS trip FROM @ordered_stops)
)
SELECT
    snapshot_date, advertised_train_ident, service_date,
    count(DISTINCT location_signature) AS stops_count,
    string_agg(location_signature, ',' ORDER BY place) FILTER (place = first_visit) AS through_stations,
    max(canceled) AS any_canceled,
    first(operator ORDER BY operator_votes DESC, operator) AS operator,
    first(train_owner ORDER BY owner_votes DESC, train_owner) AS train_owner,
    first(from_locations ORDER BY from_votes DESC, from_locations) AS from_locations,
    first(to_locations ORDER BY to_votes DESC, to_locations) AS to_locations
FROM counted
GROUP BY ALL
