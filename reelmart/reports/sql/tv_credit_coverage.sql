SELECT *
FROM (
    SELECT count(*) AS credit_rows, count(DISTINCT series_tconst) AS series_count,
           count(DISTINCT episode_tconst) AS episode_count, count(DISTINCT person_nconst) AS people_count,
           count(average_rating) AS rows_with_rating
    FROM mart_episode_credits
) POSITIONAL JOIN (
    SELECT count(*) AS rollup_rows, count(DISTINCT series_tconst) AS rollup_series,
           count(DISTINCT person_nconst) AS rollup_people,
           round(avg(episode_count)::DECIMAL(30, 9), 2)::DOUBLE AS avg_episode_coverage,
           round(avg(avg_episode_rating)::DECIMAL(30, 9), 2)::DOUBLE AS avg_episode_rating
    FROM mart_series_people_rollup
)
