SELECT *
FROM (
    SELECT count(*) AS total_episodes, count(average_rating) AS rated_episodes,
           round(avg(average_rating)::DECIMAL(30, 9), 2)::DOUBLE AS avg_rating,
           count(*) FILTER (average_rating >= 8) / nullif(count(*), 0) AS high_rated_share,
           sum(episode_aka_count)::BIGINT AS episode_akas
    FROM mart_episode_enriched
) POSITIONAL JOIN (
    SELECT count(*) AS locale_rows, count(DISTINCT episode_tconst) AS locale_episodes,
           count(DISTINCT region) AS region_count, count(DISTINCT language) AS language_count,
           sum(aka_count)::BIGINT AS locale_akas,
           count(*) FILTER (aka_count >= 3) / nullif(count(*), 0) AS pocket_share
    FROM mart_series_akas
)
