SELECT (row_number() OVER (ORDER BY movie_count DESC, total_votes DESC, director_nconst, dop_nconst))::INTEGER
           AS place, *
FROM mart_director_credits
QUALIFY place <= 10
