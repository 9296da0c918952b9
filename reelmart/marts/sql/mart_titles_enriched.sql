SELECT tconst, primary_title, original_title, title_type, start_year, end_year, runtime_minutes, genres,
       is_adult, average_rating, num_votes,
       CASE WHEN average_rating IS NULL THEN 'unrated' WHEN average_rating < 4 THEN 'poor'
            WHEN average_rating < 6 THEN 'average' WHEN average_rating < 8 THEN 'good'
            ELSE 'excellent' END AS rating_bucket,
       CASE WHEN start_year < 1950 THEN 'pre-1950' WHEN start_year < 1980 THEN '1950s-1970s'
            WHEN start_year < 2000 THEN '1980s-1990s' WHEN start_year < 2010 THEN '2000s'
            WHEN start_year < 2020 THEN '2010s' WHEN start_year >= 2020 THEN '2020s+' END AS era
FROM basics
LEFT JOIN ratings USING (tconst)
