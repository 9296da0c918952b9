SELECT 'basics' AS table_name, count(*) AS row_count FROM basics
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'akas', count(*) FROM akas
UNION ALL SELECT 'names', count(*) FROM names
UNION ALL SELECT 'crew', count(*) FROM crew
UNION ALL SELECT 'episodes', count(*) FROM episodes
UNION ALL SELECT 'principals', count(*) FROM principals
UNION ALL SELECT 'diary', count(*) FROM diary
UNION ALL SELECT 'mart_titles_enriched', count(*) FROM mart_titles_enriched
UNION ALL SELECT 'mart_movie_credits', count(*) FROM mart_movie_credits
UNION ALL SELECT 'mart_director_credits', count(*) FROM mart_director_credits
UNION ALL SELECT 'mart_episode_enriched', count(*) FROM mart_episode_enriched
UNION ALL SELECT 'mart_episode_credits', count(*) FROM mart_episode_credits
UNION ALL SELECT 'mart_series_people_rollup', count(*) FROM mart_series_people_rollup
UNION ALL SELECT 'mart_series_akas', count(*) FROM mart_series_akas
UNION ALL SELECT 'mart_diary_rollup', count(*) FROM mart_diary_rollup
UNION ALL SELECT 'mart_movie_matches', count(*) FROM mart_movie_matches
