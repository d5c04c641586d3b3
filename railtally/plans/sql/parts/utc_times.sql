-- The list `time_texts` of the enclosing row as UTC times, with null for junk.
list_transform(time_texts, lambda t: CASE
    WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN make_timestamp(epoch_us(try_cast(t AS TIMESTAMPTZ)))
    WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
        THEN try_cast(t AS TIMESTAMP)
END)
