SELECT table_name, sum(copies)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (NOT keyed), 0)::BIGINT AS missing_key_rows,
       count(*) FILTER (keyed) AS distinct_keys,
       count(*) FILTER (keyed AND copies > 1) AS repeated_keys,
       count(*) FILTER (keyed AND variants > 1) AS conflicting_keys
FROM (
    SELECT table_name, id IS NOT NULL AND number IS NOT NULL AS keyed,
           count(*) AS copies, count(DISTINCT cells) AS variants
    FROM dump_keys
    GROUP BY table_name, id, number
)
GROUP BY table_name
