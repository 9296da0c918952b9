SELECT count(*) AS total_rows, count(matched_tconst) AS matched_rows,
       total_rows - matched_rows AS unmatched_rows,
       (20000 * matched_rows + total_rows) // (2 * total_rows) / 100 AS match_rate_pct
FROM mart_movie_matches
