SELECT person_name, credit_type, max(episode_count) AS max_episode_count
FROM mart_series_people_rollup
WHERE person_name IS NOT NULL
GROUP BY ALL
