SELECT director_name, dop_name, max(movie_count) AS max_movie_count
FROM mart_director_credits
WHERE director_name IS NOT NULL AND dop_name IS NOT NULL
GROUP BY ALL
