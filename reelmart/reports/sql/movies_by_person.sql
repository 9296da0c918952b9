SELECT search_role, search_name, tconst, coalesce(primary_title, '') AS primary_title, start_year,
       coalesce(COLUMNS('_names$'), '')
FROM (
    SELECT 'director' AS search_role, 'Ilvane Drossmarek' AS search_name, directors_names AS searched, *
    FROM mart_movie_credits
    UNION ALL SELECT 'actor', 'Orsolo Vantrebek', actors_names, * FROM mart_movie_credits
    UNION ALL SELECT 'cinematographer', 'Tevrin Oskaldine', dop_names, * FROM mart_movie_credits
)
WHERE regexp_matches(lower(searched), '(^|,)[\s\v\x85\pZ]*' || lower(search_name) || '[\s\v\x85\pZ]*(,|$)')
