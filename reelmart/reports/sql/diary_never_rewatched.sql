SELECT (row_number() OVER (ORDER BY last_watch_date DESC, diary_entries DESC, film_name, film_year))::INTEGER
           AS place,
       * EXCLUDE (rewatch_count)
FROM diary_films
WHERE film_name IS NOT NULL AND rewatch_count = 0
QUALIFY place <= 20
