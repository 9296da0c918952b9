SELECT count(*) AS total_director_rows, count(dop_nconst) AS with_dop, count(avg_rating) AS with_avg_rating,
       sum(movie_count)::BIGINT AS summed_movie_count, sum(total_votes)::BIGINT AS summed_votes,
       with_dop / nullif(total_director_rows, 0) AS dop_share
FROM mart_director_credits
