SELECT * EXCLUDE (file_name) FROM @stream_history_upsert
