WITH pointers AS (
    SELECT 'ratings.tconst' AS link, tconst AS id FROM ratings
    UNION ALL SELECT 'akas.title_id', title_id FROM akas
    UNION ALL SELECT 'crew.tconst', tconst FROM crew
    UNION ALL SELECT 'episodes.tconst', tconst FROM episodes
    UNION ALL SELECT 'episodes.parent_tconst', parent_tconst FROM episodes
    UNION ALL SELECT 'principals.tconst', tconst FROM principals
    UNION ALL SELECT 'names.known_for_titles', trim(unnest(string_split(known_for_titles, ',')), ' ') FROM names
    UNION ALL SELECT 'principals.nconst', nconst FROM principals
    UNION ALL SELECT 'crew.directors', trim(unnest(string_split(directors, ',')), ' ') FROM crew
    UNION ALL SELECT 'crew.writers', trim(unnest(string_split(writers, ',')), ' ') FROM crew
), judged AS (
    SELECT link, nullif(id, '') AS id,
           if(link IN ('principals.nconst', 'crew.directors', 'crew.writers'),
              id NOT IN (SELECT nconst FROM names), id NOT IN (SELECT tconst FROM basics)) AS orphaned
    FROM pointers
)
SELECT link, count(id) AS reference_count, count(id) FILTER (orphaned) AS orphan_count,
       count(DISTINCT id) FILTER (orphaned) AS orphan_ids
FROM judged
GROUP BY link
