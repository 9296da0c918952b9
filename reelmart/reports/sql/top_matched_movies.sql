SELECT (row_number() OVER (ORDER BY diary_watches DESC, catalog_votes DESC, matched_tconst))::INTEGER AS place,
       *
FROM (
    SELECT matched_tconst, matched_primary_title, matched_start_year, count(*) AS diary_watches,
           round(avg(diary_rating)::DECIMAL(30, 9), 2)::DOUBLE AS avg_diary_rating,
           round(avg(catalog_rating)::DECIMAL(30, 9), 2)::DOUBLE AS avg_catalog_rating, catalog_votes
    FROM mart_movie_matches
    WHERE matched_tconst IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 20
