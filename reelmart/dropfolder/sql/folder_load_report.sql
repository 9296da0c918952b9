SELECT file_name, target, count(DISTINCT file_name) AS files,
       count(*) FILTER (line_no > header_line_no AND line_text <> '') AS row_count,
       row_count - count(reason) AS indexed, count(reason) AS errors
FROM tsv_lines
JOIN folder_files USING (file_name)
LEFT JOIN (SELECT line_no, reason FROM folder_dead_letters) USING (line_no)
GROUP BY GROUPING SETS ((file_name, target), ())
