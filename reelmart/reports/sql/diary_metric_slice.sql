SELECT (row_number() OVER (ORDER BY films_logged DESC, lower(metric_key) DESC, metric_type))::INTEGER AS place,
       *
FROM mart_diary_rollup
QUALIFY place <= 25
