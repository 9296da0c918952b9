WITH keyed AS (
    SELECT 'basics' AS table_name, dump_date, tconst AS id, '0' AS ordering, is_adult FROM raw_basics
    UNION ALL SELECT 'ratings', dump_date, tconst, '0', NULL FROM raw_ratings
    UNION ALL SELECT 'akas', dump_date, title_id, ordering, NULL FROM raw_akas
    UNION ALL SELECT 'names', dump_date, nconst, '0', NULL FROM raw_names
    UNION ALL SELECT 'crew', dump_date, tconst, '0', NULL FROM raw_crew
    UNION ALL SELECT 'episodes', dump_date, tconst, '0', NULL FROM raw_episodes
    UNION ALL SELECT 'principals', dump_date, tconst, ordering, NULL FROM raw_principals
), judged AS (
    SELECT table_name, dump_date, id,
           try_cast(regexp_extract(ordering, '^[\s\v\x85\pZ]*([0-9]+)[\s\v\x85\pZ]*$', 1) AS INTEGER) AS number,
           nullif(id, '\N') IS NOT NULL AND number IS NOT NULL AND coalesce(
               nullif(is_adult, '\N') SIMILAR TO '[\s\v\x85\pZ]*[+-]?[0-9]+[\s\v\x85\pZ]*', true) AS accepted
    FROM keyed
), aged AS (
    SELECT *, min(dump_date) FILTER (accepted) OVER (PARTITION BY table_name, id, number) AS first_day
    FROM judged
), counted AS (
    SELECT table_name, dump_date, count(*) AS rows_read, count(*) FILTER (NOT accepted) AS rejected,
           count(DISTINCT (id, number)) FILTER (accepted AND dump_date = first_day) AS inserted
    FROM aged
    GROUP BY ALL
)
SELECT *, rows_read - rejected - inserted AS skipped,
       (sum(inserted) OVER (PARTITION BY table_name ORDER BY dump_date))::BIGINT AS stored_rows
FROM counted
