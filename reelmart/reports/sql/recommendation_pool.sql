SELECT rating_bucket, count(*) AS movies, rating_bucket IN ('average', 'good', 'excellent') AS selected,
       (sum(movies) OVER ())::BIGINT AS total_eligible,
       (sum(if(selected, movies, 0)) OVER ())::BIGINT AS selected_eligible
FROM mart_titles_enriched
WHERE title_type = 'movie' AND primary_title IS NOT NULL AND num_votes >= 10000
  AND list_has_all(regexp_extract_all(lower(genres), '[\pL\pN]+'), ['sci', 'fi'])
GROUP BY rating_bucket
