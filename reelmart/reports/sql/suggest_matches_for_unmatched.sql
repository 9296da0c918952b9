WITH spellings AS (
    SELECT tconst, lower(trim(unnest([primary_title, original_title]), ' ')) AS spelling FROM basics
    UNION SELECT title_id, lower(trim(title, ' ')) FROM akas
)
SELECT DISTINCT ON (film_name, film_year)
       film_name, film_year, diary_rows, tconst AS suggested_tconst, abs(start_year - film_year) AS year_gap,
       count(*) OVER (PARTITION BY film_name, film_year) AS candidate_count
FROM missed_films
JOIN spellings ON spelling = lower(film_name)
JOIN mart_titles_enriched USING (tconst)
WHERE title_type = 'movie' AND year_gap <= 1
ORDER BY year_gap, num_votes DESC, tconst
