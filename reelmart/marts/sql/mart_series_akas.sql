SELECT series_tconst, series_title, episode_tconst, season_number, episode_number, region, language,
       count(title_id) AS aka_count, string_agg(DISTINCT title, ' | ' ORDER BY title) AS sample_titles
FROM mart_episode_enriched
LEFT JOIN akas ON title_id = episode_tconst
GROUP BY ALL
