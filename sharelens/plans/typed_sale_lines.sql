WITH {{typed}}
SELECT * FROM typed_lines
