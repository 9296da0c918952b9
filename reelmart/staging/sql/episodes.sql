SELECT tconst, nullif(parent_tconst, '\N') AS parent_tconst,
       try_cast(regexp_extract(COLUMNS(['season_number', 'episode_number']),
                               '^[\s\v\x85\pZ]*([0-9]+)[\s\v\x85\pZ]*$', 1) AS INTEGER)
FROM raw_episodes
WHERE tconst <> '\N'
QUALIFY line_no = min(line_no) OVER (PARTITION BY tconst)
