SELECT (row_number() OVER (ORDER BY num_votes DESC, average_rating DESC, episode_tconst))::INTEGER AS place,
       episode_tconst, series_title, season_number, episode_number, episode_title, average_rating, num_votes,
       episode_aka_count
FROM mart_episode_enriched
QUALIFY place <= 15
