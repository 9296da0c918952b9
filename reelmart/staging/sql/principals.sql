WITH cells AS (
    SELECT line_no, nullif(COLUMNS(* EXCLUDE (line_no, dump_date, ordering)), '\N'),
           try_cast(regexp_extract(ordering, '^[\s\v\x85\pZ]*([0-9]+)[\s\v\x85\pZ]*$', 1) AS INTEGER) AS number
    FROM raw_principals
)
SELECT tconst, number AS ordering, nconst, category, job, characters
FROM cells
WHERE tconst IS NOT NULL AND number IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY tconst, number)
