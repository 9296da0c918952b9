SELECT metric_type, metric_key, count(*) AS films_logged,
       count(DISTINCT coalesce(entry_uri, film_name)) AS unique_titles,
       avg(rating) AS avg_rating, count(*) FILTER (rewatch) AS rewatch_count,
       min(activity_date) AS first_watch_date, max(activity_date) AS last_watch_date
FROM (
    SELECT 'overall' AS metric_type, 'all' AS metric_key, * FROM diary_entries
    UNION ALL SELECT 'watched_month', strftime(activity_date, '%Y-%m'), * FROM diary_entries
    UNION ALL SELECT 'film_year', film_year::TEXT, * FROM diary_entries
    UNION ALL SELECT 'tag', left(tag, 100), * EXCLUDE (tag) FROM diary_tag_uses
)
WHERE metric_key IS NOT NULL
GROUP BY ALL
