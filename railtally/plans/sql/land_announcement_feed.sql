SELECT * EXCLUDE (fetched_at) FROM @newest_feed_records
