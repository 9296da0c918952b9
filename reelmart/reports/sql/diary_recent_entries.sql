SELECT (row_number() OVER (ORDER BY activity_date DESC, diary_id DESC))::INTEGER AS place,
       * EXCLUDE (entry_date, entry_uri, watched_date)
FROM diary_entries
WHERE year(activity_date) = 2024 AND film_year = 1999
QUALIFY place <= 20
