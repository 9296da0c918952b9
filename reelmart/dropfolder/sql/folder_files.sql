-- Each TSV file with its header and target.
SELECT file_name, min(line_no) AS header_line_no, string_split(arg_min(line_text, line_no), chr(9)) AS header,
       count(*) AS line_count,
       left(trim(regexp_replace(lower('movies-' || file_name[:-5]), '[^a-z0-9._-]+', '-', 'g'), '-._'), 255)
           AS target
FROM tsv_lines
WHERE file_name LIKE '%.tsv'
GROUP BY file_name
