SELECT tconst, primary_title, start_year, count(diary_id) > 0 AS watched, count(diary_id) AS diary_watches,
       max(activity_date) AS last_watch_date
FROM basics
LEFT JOIN mart_movie_matches ON matched_tconst = tconst
WHERE tconst IN (SELECT tconst FROM movies_by_person WHERE search_role = 'director')
GROUP BY ALL
