SELECT * FROM mart_movie_matches
