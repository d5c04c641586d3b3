WITH reported_events AS @apply_refetches
SELECT * FROM @trips_of_events
