SELECT table_name, if(table_name LIKE 'mart%', 'mart', 'staging') AS layer, row_count, documents
FROM table_sizes
LEFT JOIN (SELECT mart_name, count(*) AS documents FROM document_ids GROUP BY ALL) ON mart_name = table_name
