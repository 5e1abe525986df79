-- Length of every text line in code points.
SELECT file_name, line_no, CAST(length(value) AS INTEGER) AS length FROM text_lines
