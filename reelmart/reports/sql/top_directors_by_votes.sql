SELECT (row_number() OVER (ORDER BY total_votes DESC, director_nconst))::INTEGER AS place, *
FROM (
    SELECT director_nconst, director_name, count(*) AS relationship_rows,
           sum(movie_count)::BIGINT AS total_movie_count, sum(total_votes)::BIGINT AS total_votes,
           round(avg(avg_rating)::DECIMAL(30, 9), 2)::DOUBLE AS avg_relationship_rating
    FROM mart_director_credits
    GROUP BY ALL
)
QUALIFY place <= 10
