SELECT count(*) AS total_movies,
       count(nullif(COLUMNS('(.*)_nconsts'), '')) AS 'with_\1',
       count(*) FILTER (directors_nconsts <> '' AND dop_nconsts <> '') AS with_director_and_dop,
       count(average_rating) AS with_rating,
       count(nullif(directors_nconsts, '')) / nullif(count(*), 0) AS director_share,
       count(nullif(dop_nconsts, '')) / nullif(count(*), 0) AS dop_share
FROM mart_movie_credits
