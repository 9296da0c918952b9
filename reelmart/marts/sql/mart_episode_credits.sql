WITH credits AS (
    SELECT tconst, nconst, lower(category) AS credit_type, job, characters FROM principals
    UNION SELECT tconst, trim(unnest(string_split(directors, ',')), ' '), 'director', NULL, NULL FROM crew
    UNION SELECT tconst, trim(unnest(string_split(writers, ',')), ' '), 'writer', NULL, NULL FROM crew
)
SELECT series_tconst, series_title, episode_tconst, episode_title, season_number, episode_number,
       nconst AS person_nconst, primary_name AS person_name, credit_type, job, characters,
       average_rating, num_votes
FROM credits
JOIN mart_episode_enriched ON episode_tconst = tconst
LEFT JOIN names USING (nconst)
WHERE nconst <> ''
