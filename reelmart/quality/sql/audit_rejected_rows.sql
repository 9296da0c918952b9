SELECT table_name, reason, count(*) AS rejected_rows, min(line_no) AS first_line_no
FROM (
    SELECT table_name[5:] AS table_name, line_no,
           CASE WHEN id IS NULL AND table_name = 'raw_akas' THEN 'missing_title_id'
                WHEN id IS NULL AND table_name = 'raw_names' THEN 'missing_nconst'
                WHEN id IS NULL THEN 'missing_tconst'
                WHEN number IS NULL THEN 'missing_ordering'
                WHEN table_name = 'raw_basics'
                     AND cells[4] NOT SIMILAR TO '\\N|[\s\v\x85\pZ]*[+-]?[0-9]+[\s\v\x85\pZ]*'
                     THEN 'unreadable_is_adult' END AS reason
    FROM dump_keys
    UNION ALL
    SELECT 'diary', line_no,
           if(day = '' OR day IS NULL OR day SIMILAR TO '\d{4}-\d\d?-\d\d?' AND year(try_cast(day AS DATE)) > 0,
              'unreadable_watched_date', 'unreadable_entry_date')
    FROM (
        SELECT line_no,
               regexp_replace(nullif(entry_date, '\N'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS day
        FROM raw_diary
        WHERE line_no NOT IN (SELECT diary_id FROM diary)
    )
)
WHERE reason IS NOT NULL
GROUP BY ALL
