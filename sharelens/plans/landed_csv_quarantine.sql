WITH {{landed}}
SELECT file_name, line_no, line, reason FROM judged WHERE reason IS NOT NULL
