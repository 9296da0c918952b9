-- Every credit on a movie in one of the five roles. The person may be null.
SELECT tconst, nconst, role
FROM (
    SELECT tconst, trim(unnest(string_split(directors, ',')), ' ') AS nconst, 'directors' AS role
    FROM crew WHERE directors <> ''
    UNION ALL
    SELECT tconst, nconst, unnest([
        if(category IN ('actor', 'actress'), 'actors', NULL),
        if(category IN ('cinematographer', 'director of photography', 'director_of_photography')
           OR job ILIKE '%director of photography%', 'dop', NULL),
        if(category = 'editor' OR job ILIKE '%editor%', 'editor', NULL),
        if(category = 'composer' OR job ILIKE '%composer%', 'composer', NULL)
    ])
    FROM principals
)
JOIN basics USING (tconst)
WHERE title_type = 'movie' AND role IS NOT NULL
