-- The kind of event that each lower-case activity type stands for.
SELECT unnest(['avgang', 'avgång', 'avgångar', 'departure']) AS word, 'departures' AS kind
UNION ALL
SELECT unnest(['ankomst', 'ankomster', 'arrival']), 'arrivals'
