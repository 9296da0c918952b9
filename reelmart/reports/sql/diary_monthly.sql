SELECT (row_number() OVER (ORDER BY metric_key DESC))::INTEGER AS place, metric_key AS watched_month,
       films_logged, unique_titles, round(avg_rating::DECIMAL(30, 9), 2)::DOUBLE AS avg_rating, rewatch_count
FROM mart_diary_rollup
WHERE metric_type = 'watched_month' AND year(first_watch_date) = 2024
