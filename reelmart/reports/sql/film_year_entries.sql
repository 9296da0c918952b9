SELECT entry.*, matched_tconst, matched_primary_title, matched_start_year,
       catalog_rating, catalog_votes, match_confidence
FROM diary_entries entry
JOIN mart_movie_matches USING (diary_id)
WHERE entry.film_year = 1999
