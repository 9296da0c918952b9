SELECT series_title, season_number, count(*) AS episodes, avg(average_rating) AS avg_rating,
       coalesce(sum(num_votes), 0)::BIGINT AS total_votes,
       (sum(count(*)) OVER (PARTITION BY series_title))::BIGINT AS series_episodes
FROM mart_episode_enriched
WHERE series_title IS NOT NULL
GROUP BY series_title, season_number
QUALIFY season_number >= 1
