SELECT file_name, target, line_count - 1 AS row_count
FROM folder_files
