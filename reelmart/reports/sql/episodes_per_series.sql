SELECT series_title, count(*) AS episodes
FROM mart_episode_enriched
WHERE series_title IS NOT NULL
GROUP BY series_title
