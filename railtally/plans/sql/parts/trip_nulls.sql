-- The number of null columns in the enclosing query's row `trip`.
len(list_filter(json_extract(to_json(trip), '$.*'), lambda v: coalesce(json_type(v), 'NULL') = 'NULL'))
