WITH cells AS (
    SELECT line_no, nullif(regexp_replace(nullif(COLUMNS(* EXCLUDE (line_no)), '\N'),
                                          '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
    FROM raw_diary
), dated AS (
    SELECT *,
           CASE WHEN entry_date SIMILAR TO '\d{4}-\d\d?-\d\d?' AND entry_date NOT LIKE '0000%'
                THEN try_cast(entry_date AS DATE) END AS logged,
           CASE WHEN watched_date SIMILAR TO '\d{4}-\d\d?-\d\d?' AND watched_date NOT LIKE '0000%'
                THEN try_cast(watched_date AS DATE) END AS watched,
           CASE WHEN rating SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
                THEN try_cast(rating AS DOUBLE) END AS stars
    FROM cells
)
SELECT line_no AS diary_id, logged AS entry_date, film_name,
       CASE WHEN film_year SIMILAR TO '\d+' THEN try_cast(film_year AS INTEGER) END AS film_year,
       entry_uri,
       CASE WHEN isfinite(stars) THEN stars END AS rating,
       coalesce(lower(rewatch) IN ('yes', 'true', '1', 'y'), false) AS rewatch,
       tags, watched AS watched_date
FROM dated
WHERE (dated.entry_date IS NULL OR logged IS NOT NULL) AND (dated.watched_date IS NULL OR watched IS NOT NULL)
