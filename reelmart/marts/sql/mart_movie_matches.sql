SELECT DISTINCT ON (diary_id) *
FROM match_candidates
ORDER BY match_confidence <> 'exact_primary_title_year', catalog_votes DESC, catalog_rating DESC, matched_tconst
