-- The diary films without a match, and their number of entries.
SELECT film_name, film_year, count(*) AS diary_rows
FROM mart_movie_matches
WHERE matched_tconst IS NULL
GROUP BY ALL
