WITH judged AS (
    SELECT line_no, file_name, target, string_split(line_text, chr(9)) AS cells,
           nullif(nullif(cells[len(header) + 1 - list_position(list_reverse(header), 'tconst')], ''), '\N')
               AS doc_id,
           len(cells) <= len(header) AS fits
    FROM tsv_lines
    JOIN folder_files USING (file_name)
    WHERE line_no > header_line_no AND line_text <> ''
)
SELECT line_no, file_name, target, doc_id, if(fits, 'id_exists', 'too_many_cells') AS reason
FROM judged
QUALIFY NOT fits OR doc_id IS NOT NULL
    AND row_number() OVER (PARTITION BY target, doc_id, fits ORDER BY file_name, line_no) > 1
