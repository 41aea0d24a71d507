SELECT table_name, file_name, line_no, line_text, bad_column, bad_value
FROM judged_lines
WHERE NOT is_loaded
