SELECT series_tconst, person_nconst, person_name, credit_type, episode_count, avg_episode_rating,
       total_episode_votes
FROM mart_series_people_rollup
WHERE avg_episode_rating IS NOT NULL
