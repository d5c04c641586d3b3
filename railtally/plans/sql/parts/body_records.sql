-- The objects listed in the enclosing row's `body`, or null if it is unreadable.
CASE WHEN json_type(try_cast(body AS JSON), '$.RESPONSE.RESULT[0].TrainAnnouncement') = 'ARRAY' THEN list_filter(
    json_extract(try_cast(body AS JSON), '$.RESPONSE.RESULT[0].TrainAnnouncement[*]'),
    lambda item: json_type(item) = 'OBJECT'
) END
