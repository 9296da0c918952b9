SELECT tconst, primary_title, director_nconst, primary_name AS director_name
FROM (SELECT tconst, unnest(string_split(directors, ',')) AS director_nconst FROM crew WHERE directors <> '')
JOIN basics USING (tconst)
LEFT JOIN names ON nconst = trim(director_nconst, ' ')
WHERE title_type = 'movie'
