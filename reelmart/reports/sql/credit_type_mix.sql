SELECT credit_type, count(*) AS credit_rows, count(DISTINCT episode_tconst) AS episode_count
FROM mart_episode_credits
GROUP BY ALL
