SELECT (row_number() OVER (
           ORDER BY episode_count DESC, total_episode_votes DESC, series_tconst, person_nconst, credit_type
       ))::INTEGER AS place,
       * EXCLUDE (first_season, last_season, first_episode_number, last_episode_number, featured)
FROM mart_series_people_rollup
JOIN (
    SELECT lower(series_title) AS featured, count(DISTINCT episode_tconst) AS all_episodes,
           count(DISTINCT person_nconst) AS all_people, count(*) AS all_credit_rows
    FROM mart_episode_credits
    WHERE featured = 'harbour of velmora'
    GROUP BY ALL
) ON lower(series_title) = featured
QUALIFY place <= 20
