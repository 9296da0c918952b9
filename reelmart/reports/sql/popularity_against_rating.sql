SELECT tconst, primary_title, era, rating_bucket, average_rating, num_votes
FROM mart_titles_enriched
WHERE title_type = 'movie' AND average_rating IS NOT NULL AND num_votes IS NOT NULL
