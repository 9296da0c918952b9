SELECT (row_number() OVER (ORDER BY diary_entries DESC, film_name, film_year))::INTEGER AS place, *
FROM diary_films
QUALIFY place <= 15
