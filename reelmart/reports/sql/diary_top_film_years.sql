SELECT (row_number() OVER (ORDER BY avg_rating DESC, films_logged DESC, film_year))::INTEGER AS place, *
FROM (
    SELECT try_cast(metric_key AS INTEGER) AS film_year, films_logged, unique_titles,
           round(avg_rating::DECIMAL(30, 9), 2)::DOUBLE AS avg_rating, rewatch_count
    FROM mart_diary_rollup
    WHERE metric_type = 'film_year'
)
QUALIFY place <= 20
