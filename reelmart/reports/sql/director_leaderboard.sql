SELECT director_name, max(movie_count) AS max_movie_count, max(total_votes) AS max_total_votes,
       avg(avg_rating) FILTER (total_votes >= 10000) AS popular_avg_rating
FROM mart_director_credits
WHERE director_name IS NOT NULL
GROUP BY ALL
