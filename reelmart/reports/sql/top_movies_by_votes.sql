SELECT (row_number() OVER (ORDER BY num_votes DESC, average_rating DESC, tconst))::INTEGER AS place,
       tconst, primary_title, start_year, COLUMNS('_names$'), average_rating, num_votes, rating_bucket
FROM mart_movie_credits
JOIN (SELECT tconst, rating_bucket FROM mart_titles_enriched) USING (tconst)
QUALIFY place <= 10
