SELECT (row_number() OVER (ORDER BY episode_count DESC, series_count DESC, person_name, credit_type))::INTEGER
           AS place, *
FROM (
    SELECT person_name, credit_type, count(DISTINCT episode_tconst) AS episode_count,
           count(DISTINCT series_tconst) AS series_count
    FROM mart_episode_credits
    GROUP BY ALL
)
QUALIFY place <= 15
