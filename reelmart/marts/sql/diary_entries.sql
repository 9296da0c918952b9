-- The diary with the day that counts for each entry.
SELECT diary_id, coalesce(watched_date, entry_date) AS activity_date, * EXCLUDE (diary_id)
FROM diary
