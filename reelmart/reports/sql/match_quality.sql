SELECT match_confidence, row_count,
       (20000 * row_count + overall.total_rows) // (2 * overall.total_rows) / 100 AS pct_of_total, overall.*
FROM (
    SELECT match_confidence, count(*) AS row_count, (SELECT totals FROM match_overview totals) AS overall
    FROM mart_movie_matches
    GROUP BY match_confidence
)
