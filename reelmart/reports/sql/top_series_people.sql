SELECT (row_number() OVER (
           ORDER BY episode_count DESC, total_episode_votes DESC, series_tconst, person_nconst, credit_type
       ))::INTEGER AS place,
       * EXCLUDE (first_season, last_season, first_episode_number, last_episode_number)
FROM mart_series_people_rollup
QUALIFY place <= 15
