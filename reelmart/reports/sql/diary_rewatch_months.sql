SELECT (row_number() OVER (ORDER BY rewatch_count DESC, metric_key DESC))::INTEGER AS place,
       metric_key AS watched_month, films_logged, rewatch_count,
       (2000 * rewatch_count + films_logged) // (2 * films_logged) / 10 AS rewatch_pct
FROM mart_diary_rollup
WHERE metric_type = 'watched_month'
QUALIFY place <= 20
