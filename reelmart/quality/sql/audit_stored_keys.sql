SELECT *, 0::BIGINT AS repeated_keys, 0::BIGINT AS unidentified_rows
FROM table_sizes
