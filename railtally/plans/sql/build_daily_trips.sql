WITH reported_events AS @classified_announcements
SELECT * FROM @trips_of_events
