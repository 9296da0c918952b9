SELECT DISTINCT ON (diary_id) * REPLACE (NULL::DOUBLE AS catalog_rating, NULL::INTEGER AS catalog_votes)
FROM match_candidates
ORDER BY match_confidence <> 'exact_primary_title_year', matched_tconst
