WITH cells AS (
    SELECT line_no, nullif(COLUMNS(* EXCLUDE (line_no, dump_date)), '\N'),
           regexp_extract(is_adult, '^[\s\v\x85\pZ]*[+-]?([0-9]+)[\s\v\x85\pZ]*$', 1) AS flag
    FROM raw_basics
)
SELECT tconst, title_type, primary_title, original_title,
       ltrim(nullif(flag, ''), '0') <> '' AS is_adult,
       nullif(try_cast(regexp_extract(COLUMNS(['start_year', 'end_year', 'runtime_minutes']),
                                      '^[\s\v\x85\pZ]*([0-9]+)[\s\v\x85\pZ]*$', 1) AS INTEGER), 0),
       genres
FROM cells
WHERE tconst IS NOT NULL AND (cells.is_adult IS NULL OR flag <> '')
QUALIFY line_no = min(line_no) OVER (PARTITION BY tconst)
