WITH lists AS (
    SELECT tconst, role, string_agg(DISTINCT nconst, ',' ORDER BY nconst) AS ids,
           string_agg(DISTINCT primary_name, ', ' ORDER BY primary_name) AS people
    FROM movie_people
    LEFT JOIN names USING (nconst)
    GROUP BY ALL
), by_role AS (
    SELECT tconst, map_from_entries(list((role, ids))) AS ids, map_from_entries(list((role, people))) AS people
    FROM lists
    GROUP BY tconst
)
SELECT tconst, primary_title, original_title, start_year,
       ids['directors'] AS directors_nconsts, people['directors'] AS directors_names,
       ids['actors'] AS actors_nconsts, people['actors'] AS actors_names,
       ids['dop'] AS dop_nconsts, people['dop'] AS dop_names,
       ids['editor'] AS editor_nconsts, people['editor'] AS editor_names,
       ids['composer'] AS composer_nconsts, people['composer'] AS composer_names,
       average_rating, num_votes
FROM mart_titles_enriched
LEFT JOIN by_role USING (tconst)
WHERE title_type = 'movie'
