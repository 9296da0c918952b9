SELECT * FROM mart_titles_enriched
