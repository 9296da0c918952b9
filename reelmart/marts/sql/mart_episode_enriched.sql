SELECT series.tconst AS series_tconst, series.primary_title AS series_title,
       own.tconst AS episode_tconst, own.primary_title AS episode_title, season_number, episode_number,
       own.start_year, own.runtime_minutes, own.genres, own.average_rating, own.num_votes,
       count(title_id) AS episode_aka_count,
       string_agg(DISTINCT region, ',' ORDER BY region) AS episode_regions,
       string_agg(DISTINCT language, ',' ORDER BY language) AS episode_languages
FROM episodes
JOIN mart_titles_enriched own ON own.tconst = episodes.tconst
JOIN basics series ON series.tconst = parent_tconst AND series.title_type IN ('tvSeries', 'tvMiniSeries')
LEFT JOIN akas ON title_id = own.tconst
GROUP BY ALL
