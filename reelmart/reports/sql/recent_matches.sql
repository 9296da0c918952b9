SELECT (row_number() OVER (ORDER BY activity_date DESC, diary_id DESC))::INTEGER AS place,
       diary_id, activity_date, film_name, film_year, diary_rating,
       matched_tconst, matched_primary_title, catalog_rating, match_confidence
FROM mart_movie_matches
QUALIFY place <= 20
