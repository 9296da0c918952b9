SELECT start_year, count(*) AS movie_count,
       (row_number() OVER (ORDER BY count(*) DESC, start_year DESC))::INTEGER AS place
FROM basics
WHERE title_type = 'movie'
GROUP BY start_year
