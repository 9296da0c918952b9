SELECT era, rating_bucket, count(*) AS titles, count(*) FILTER (title_type = 'movie') AS movies,
       (sum(count(*)) OVER (PARTITION BY era))::BIGINT AS era_titles,
       (sum(count(*)) OVER (PARTITION BY rating_bucket))::BIGINT AS bucket_titles
FROM mart_titles_enriched
GROUP BY era, rating_bucket
