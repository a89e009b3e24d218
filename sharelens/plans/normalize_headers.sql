WITH {{landed}}
SELECT file_name, position, raw_name, clean_name,
       count(*) OVER (PARTITION BY file_name, clean_name) > 1 AS collides
FROM header_fields
