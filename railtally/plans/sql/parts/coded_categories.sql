-- The enclosing query's `trip_categories`, each with its code.
SELECT t.*, coalesce(own.code, fallback.code) AS code
FROM trip_categories t
LEFT JOIN @fit_category_codes own ON own.column_name = t.column_name AND own.category = t.category
JOIN @fit_category_codes fallback ON fallback.column_name = t.column_name AND fallback.category = 'UNKNOWN'
