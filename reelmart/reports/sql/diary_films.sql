-- The diary summed up per film name and release year.
SELECT film_name, film_year, count(*) AS diary_entries,
       round(avg(rating)::DECIMAL(30, 9), 2)::DOUBLE AS avg_rating, count(*) FILTER (rewatch) AS rewatch_count,
       min(activity_date) AS first_watch_date, max(activity_date) AS last_watch_date
FROM diary_entries
GROUP BY ALL
