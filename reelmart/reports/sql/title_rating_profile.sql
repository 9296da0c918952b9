SELECT if(grouping(title_type) = 1, 'all', 'type') AS scope, title_type,
       count(*) AS total_titles, count(average_rating) AS rated_titles,
       (2000 * rated_titles + total_titles) // (2 * total_titles) / 10 AS pct_rated,
       round(avg(average_rating)::DECIMAL(30, 9), 2)::DOUBLE AS avg_rating
FROM mart_titles_enriched
GROUP BY ROLLUP (title_type)
