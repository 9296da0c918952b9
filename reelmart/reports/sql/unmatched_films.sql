SELECT (row_number() OVER (ORDER BY diary_rows DESC, film_name, film_year))::INTEGER AS place, *
FROM missed_films
QUALIFY place <= 20
