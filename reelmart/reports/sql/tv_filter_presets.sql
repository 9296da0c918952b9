WITH verdicts AS (
    SELECT 'mart_episode_enriched' AS mart_name, MAP {
        'rated': (average_rating + num_votes) NOTNULL,
        'strong': num_votes > 999 AND average_rating >= 8,
        'many_akas': episode_aka_count > 4,
        'seasonal': season_number > 0
    } AS passes FROM mart_episode_enriched
    UNION ALL SELECT 'mart_episode_credits', MAP {
        'directors': credit_type = 'director',
        'writers': credit_type = 'writer',
        'actors': credit_type = 'actor' OR credit_type = 'actress',
        'has_job': job NOTNULL,
        'strong': num_votes > 999 AND average_rating >= 8
    } FROM mart_episode_credits
    UNION ALL SELECT 'mart_series_people_rollup', MAP {
        'recurring': episode_count > 9,
        'long_running': season_count > 2,
        'high_impact': episode_count > 9 AND round(avg_episode_rating, 9) >= 7.5,
        'directors': credit_type = 'director'
    } FROM mart_series_people_rollup
    UNION ALL SELECT 'mart_series_akas', MAP {
        'known_locale': (region || language) NOTNULL,
        'pockets': aka_count > 2,
        'us_english': region = 'US' AND language = 'en'
    } FROM mart_series_akas
)
SELECT mart_name, key AS preset, count(*) FILTER (value) AS row_count
FROM (SELECT mart_name, unnest(map_entries(passes), recursive := true) FROM verdicts)
GROUP BY ALL
