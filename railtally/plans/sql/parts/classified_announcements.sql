-- Announcements with their kind, which is null for other activities.
SELECT a.*, w.kind
FROM announcements a
LEFT JOIN @activity_words w ON lower(a.activity_type) = w.word
