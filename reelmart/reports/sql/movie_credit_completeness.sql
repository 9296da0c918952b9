SELECT directors_nconsts IS NOT NULL AS has_director, dop_nconsts IS NOT NULL AS has_dop, count(*) AS movies
FROM mart_movie_credits
GROUP BY ALL
