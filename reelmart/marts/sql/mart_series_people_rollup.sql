SELECT series_tconst, series_title, person_nconst, person_name, credit_type,
       count(DISTINCT episode_tconst) AS episode_count, count(DISTINCT season_number) AS season_count,
       min(season_number) AS first_season, max(season_number) AS last_season,
       min(episode_number) AS first_episode_number, max(episode_number) AS last_episode_number,
       avg(average_rating) AS avg_episode_rating, coalesce(sum(num_votes), 0)::BIGINT AS total_episode_votes
FROM mart_episode_credits
GROUP BY ALL
