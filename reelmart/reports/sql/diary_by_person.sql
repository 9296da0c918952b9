SELECT CASE role WHEN 'directors' THEN 'director' WHEN 'actors' THEN 'actor' WHEN 'dop' THEN 'cinematographer'
       ELSE role END AS role,
       nconst, any_value(primary_name) AS person_name,
       count(DISTINCT tconst) AS catalog_movies, count(DISTINCT matched_tconst) AS watched_movies,
       count(diary_id) AS diary_watches, avg(diary_rating) AS avg_diary_rating,
       avg(catalog_rating) AS avg_catalog_rating, max(activity_date) AS last_watch_date
FROM (SELECT DISTINCT * FROM movie_people WHERE nconst <> '') AS credits
LEFT JOIN mart_movie_matches ON matched_tconst = tconst
LEFT JOIN names USING (nconst)
GROUP BY credits.role, nconst
HAVING diary_watches > 0
