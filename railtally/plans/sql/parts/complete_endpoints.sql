-- The endpoints that make a trip.
SELECT *, dep.canceled OR arr.canceled AS canceled
FROM @endpoints_of_events
WHERE advertised_train_ident IS NOT NULL AND trip_start_date IS NOT NULL AND dep IS NOT NULL AND arr IS NOT NULL
    AND (dep.canceled OR arr.canceled OR (dep.actual IS NOT NULL AND arr.actual IS NOT NULL))
