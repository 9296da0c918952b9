SELECT series_title, count(DISTINCT region) AS region_count, count(DISTINCT language) AS language_count,
       sum(aka_count)::BIGINT AS aka_count
FROM mart_series_akas
WHERE series_title IS NOT NULL
GROUP BY ALL
