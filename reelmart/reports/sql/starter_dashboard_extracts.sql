SELECT 1 AS search_no, count(*) AS row_count FROM mart_titles_enriched WHERE title_type = 'movie'
UNION ALL SELECT 2, count(*) FROM mart_titles_enriched WHERE title_type = 'movie' AND start_year > 1899
UNION ALL SELECT 3, count(num_votes) FROM mart_titles_enriched WHERE title_type = 'movie'
UNION ALL SELECT 4, count(director_name) FROM mart_director_credits WHERE movie_count > 0
UNION ALL SELECT 5, count(director_name) FROM mart_director_credits WHERE avg_rating NOTNULL AND total_votes > 9999
UNION ALL SELECT 6, count(average_rating) FROM mart_episode_enriched WHERE season_number > 0
UNION ALL SELECT 7, count(credit_type) FROM mart_episode_credits
UNION ALL SELECT 8, count(region) FROM mart_series_akas WHERE aka_count > 0
