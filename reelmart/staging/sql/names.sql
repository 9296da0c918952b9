WITH cells AS (
    SELECT line_no, nullif(COLUMNS(* EXCLUDE (line_no, dump_date)), '\N') FROM raw_names
)
SELECT nconst, primary_name,
       try_cast(regexp_extract(COLUMNS(['birth_year', 'death_year']),
                               '^[\s\v\x85\pZ]*([0-9]+)[\s\v\x85\pZ]*$', 1) AS INTEGER),
       primary_profession, known_for_titles
FROM cells
WHERE nconst IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY nconst)
