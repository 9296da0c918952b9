SELECT (row_number() OVER (ORDER BY num_votes DESC, average_rating DESC, episode_tconst))::INTEGER AS place,
       episode_tconst, series_title, season_number, episode_number, episode_title, average_rating, num_votes,
       episode_aka_count, episode_regions, episode_languages
FROM mart_episode_enriched
WHERE lower(series_title) = 'harbour of velmora'
QUALIFY place <= 20
