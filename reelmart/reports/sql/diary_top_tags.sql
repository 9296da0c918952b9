SELECT (row_number() OVER (ORDER BY count(*) DESC, tag))::INTEGER AS place, tag, count(*) AS films_logged,
       count(DISTINCT coalesce(entry_uri, film_name)) AS unique_titles,
       round(avg(rating)::DECIMAL(30, 9), 2)::DOUBLE AS avg_rating, count(*) FILTER (rewatch) AS rewatch_count
FROM diary_tag_uses
GROUP BY tag
QUALIFY place <= 20
