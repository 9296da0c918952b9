SELECT director.nconst AS director_nconst,
       (SELECT primary_name FROM names WHERE nconst = director.nconst) AS director_name,
       dop.nconst AS dop_nconst,
       (SELECT primary_name FROM names WHERE nconst = dop.nconst) AS dop_name,
       count(DISTINCT movie.tconst) AS movie_count, avg(average_rating) AS avg_rating,
       coalesce(sum(num_votes), 0)::BIGINT AS total_votes,
       min(start_year) AS first_movie_year, max(start_year) AS last_movie_year
FROM mart_titles_enriched movie
JOIN movie_people director ON director.tconst = movie.tconst AND director.role = 'directors'
LEFT JOIN (SELECT DISTINCT * FROM movie_people WHERE role = 'dop') dop ON dop.tconst = movie.tconst
GROUP BY director.nconst, dop.nconst
