SELECT table_name,
       (CASE table_name WHEN 'mart_titles_enriched' THEN 1000 WHEN 'ratings' THEN 5000 ELSE 1 END)::BIGINT
           AS min_rows,
       row_count, if(row_count < min_rows, 'too_few', 'ok') AS status
FROM table_sizes
WHERE table_name NOT IN ('diary', 'mart_diary_rollup', 'mart_movie_matches')
UNION ALL SELECT 'mart_awards', 1, 0, 'missing'
