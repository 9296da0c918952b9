SELECT date_trunc('month', activity_date)::DATE AS activity_month,
       round(avg(diary_rating)::DECIMAL(30, 9), 2)::DOUBLE AS avg_diary_rating,
       round(avg(catalog_rating)::DECIMAL(30, 9), 2)::DOUBLE AS avg_catalog_rating,
       round((avg(diary_rating) - avg(catalog_rating))::DECIMAL(30, 9), 2)::DOUBLE AS rating_gap,
       count(*) AS matched_entries
FROM mart_movie_matches
WHERE match_confidence LIKE 'exact%' AND activity_date IS NOT NULL
GROUP BY ALL
