SELECT *, (sum(aka_count) OVER (PARTITION BY region))::BIGINT AS region_akas,
       (sum(aka_count) OVER (PARTITION BY language))::BIGINT AS language_akas,
       (row_number() OVER (ORDER BY aka_count DESC, region, language))::INTEGER AS place
FROM (SELECT region, language, sum(aka_count)::BIGINT AS aka_count FROM mart_series_akas GROUP BY ALL)
