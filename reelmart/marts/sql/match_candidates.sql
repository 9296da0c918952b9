-- Every diary entry with each movie that it could mean, or once with nulls if there is none.
SELECT diary_id, activity_date, film_name, film_year, entry_uri, rating AS diary_rating, rewatch, tags,
       tconst AS matched_tconst, primary_title AS matched_primary_title,
       original_title AS matched_original_title, start_year AS matched_start_year,
       average_rating AS catalog_rating, num_votes AS catalog_votes,
       nullif(count(tconst) OVER (PARTITION BY diary_id), 0) AS candidate_count,
       CASE WHEN tconst IS NULL THEN 'unmatched'
            WHEN lower(primary_title) = lower(film_name) THEN 'exact_primary_title_year'
            ELSE 'exact_original_title_year' END AS match_confidence
FROM diary_entries
LEFT JOIN (
    SELECT *, unnest(list_distinct([lower(primary_title), lower(original_title)])) AS spelling
    FROM mart_titles_enriched
    WHERE title_type = 'movie'
) ON start_year = film_year AND spelling = lower(film_name)
