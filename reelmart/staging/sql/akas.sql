WITH cells AS (
    SELECT line_no, nullif(COLUMNS(* EXCLUDE (line_no, dump_date, ordering, is_original_title)), '\N'),
           try_cast(regexp_extract(ordering, '^[\s\v\x85\pZ]*([0-9]+)[\s\v\x85\pZ]*$', 1) AS INTEGER) AS number,
           regexp_extract(is_original_title, '^[\s\v\x85\pZ]*([01])[\s\v\x85\pZ]*$', 1) AS flag
    FROM raw_akas
)
SELECT title_id, number AS ordering, title, region, language, types, attributes,
       nullif(flag, '') = '1' AS is_original_title
FROM cells
WHERE title_id IS NOT NULL AND number IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY title_id, number)
