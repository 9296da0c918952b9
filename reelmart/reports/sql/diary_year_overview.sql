SELECT '2024' AS watched_year, count(*) AS films_logged,
       count(DISTINCT (film_name, film_year)) AS unique_titles,
       round(avg(rating)::DECIMAL(30, 9), 2)::DOUBLE AS avg_rating, count(*) FILTER (rewatch) AS rewatch_count,
       min(activity_date) AS first_watch_date, max(activity_date) AS last_watch_date
FROM diary_entries
WHERE year(activity_date) = 2024
