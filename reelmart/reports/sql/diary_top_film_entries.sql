SELECT entry.*
FROM diary_entries entry
JOIN diary_most_logged film USING (film_name)
WHERE film.place = 1 AND entry.film_year IS NOT DISTINCT FROM film.film_year
