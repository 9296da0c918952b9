SELECT * REPLACE (round(avg_rating::DECIMAL(30, 9), 2)::DOUBLE AS avg_rating)
FROM mart_diary_rollup
WHERE metric_type = 'overall'
