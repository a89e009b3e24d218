SELECT file_name, line_no, line FROM landing_lines WHERE line_no BETWEEN 2 AND 6
