-- Every raw dump row with its key, null where missing, and its other cells.
SELECT table_name, line_no, nullif(id, '\N') AS id, cells,
       try_cast(regexp_extract(ordering, '^[\s\v\x85\pZ]*([0-9]+)[\s\v\x85\pZ]*$', 1) AS INTEGER) AS number
FROM (
    SELECT 'raw_basics' AS table_name, line_no, tconst AS id, '0' AS ordering,
           [title_type, primary_title, original_title, is_adult, start_year, end_year, runtime_minutes, genres]
               AS cells
    FROM raw_basics
    UNION ALL SELECT 'raw_ratings', line_no, tconst, '0', [average_rating, num_votes] FROM raw_ratings
    UNION ALL SELECT 'raw_akas', line_no, title_id, ordering,
                     [title, region, language, types, attributes, is_original_title] FROM raw_akas
    UNION ALL SELECT 'raw_names', line_no, nconst, '0',
                     [primary_name, birth_year, death_year, primary_profession, known_for_titles] FROM raw_names
    UNION ALL SELECT 'raw_crew', line_no, tconst, '0', [directors, writers] FROM raw_crew
    UNION ALL SELECT 'raw_episodes', line_no, tconst, '0',
                     [parent_tconst, season_number, episode_number] FROM raw_episodes
    UNION ALL SELECT 'raw_principals', line_no, tconst, ordering,
                     [nconst, category, job, characters] FROM raw_principals
)
