-- The id of every exported document, and the number of mart rows that have it.
SELECT mart_name, doc_id, count(*) AS mart_rows
FROM (
    SELECT 'mart_titles_enriched' AS mart_name, tconst AS doc_id FROM mart_titles_enriched
    UNION ALL
    SELECT 'mart_movie_credits', tconst FROM mart_movie_credits
    UNION ALL
    SELECT 'mart_director_credits', concat(director_nconst, '::', coalesce(nullif(dop_nconst, ''), 'none'))
    FROM mart_director_credits
    UNION ALL
    SELECT 'mart_episode_enriched', episode_tconst FROM mart_episode_enriched
    UNION ALL
    SELECT 'mart_episode_credits',
           concat(episode_tconst, '::', person_nconst, '::', credit_type, '::', job, '::', characters)
    FROM mart_episode_credits
    UNION ALL
    SELECT 'mart_series_people_rollup',
           concat_ws('::', series_tconst, person_nconst, coalesce(credit_type, 'None'))
    FROM mart_series_people_rollup
    UNION ALL
    SELECT 'mart_series_akas', concat_ws(
        '::', episode_tconst, coalesce(nullif(region, ''), 'na'), coalesce(nullif(language, ''), 'na'))
    FROM mart_series_akas
    UNION ALL
    SELECT 'mart_diary_rollup', concat(metric_type, '::', metric_key) FROM mart_diary_rollup
    UNION ALL
    SELECT 'mart_movie_matches', diary_id::TEXT FROM mart_movie_matches
)
GROUP BY ALL
