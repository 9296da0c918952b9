WITH verdicts AS (
    SELECT 'mart_titles_enriched' AS mart_name, MAP {
        'movies': title_type = 'movie',
        'tv': title_type = 'tvSeries' OR title_type = 'tvMiniSeries',
        'signal': num_votes > 999 AND average_rating >= 6,
        'hits': num_votes > 9999 AND average_rating >= 8,
        'recent': start_year >= 2010
    } AS passes FROM mart_titles_enriched
    UNION ALL SELECT 'mart_movie_credits', MAP {
        'has_director': directors_nconsts NOTNULL, 'no_director': directors_nconsts ISNULL,
        'has_dop': dop_nconsts NOTNULL, 'no_dop': dop_nconsts ISNULL,
        'has_composer': composer_nconsts NOTNULL, 'no_composer': composer_nconsts ISNULL,
        'has_editor': editor_nconsts NOTNULL,
        'popular': num_votes > 4999 AND average_rating >= 7
    } FROM mart_movie_credits
    UNION ALL SELECT 'mart_director_credits', MAP {
        'has_dop': dop_nconst NOTNULL, 'no_dop': dop_nconst ISNULL,
        'productive': movie_count > 4,
        'well_rated': movie_count > 4 AND round(avg_rating, 9) >= 7,
        'audience': total_votes > 99999
    } FROM mart_director_credits
    UNION ALL SELECT 'mart_movie_matches', MAP {
        'confident': match_confidence LIKE 'exact%',
        'comparable': matched_tconst NOTNULL,
        'not_low': match_confidence NOT IN ('unmatched', 'low_confidence')
    } FROM mart_movie_matches
)
SELECT mart_name, key AS preset, count(*) FILTER (value) AS row_count
FROM (SELECT mart_name, unnest(map_entries(passes), recursive := true) FROM verdicts)
GROUP BY ALL
