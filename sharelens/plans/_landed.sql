header_fields AS (
  SELECT file_name, CAST(pos AS INTEGER) AS position, parts[pos] AS raw_name,
         replace(replace(replace(replace(lower(trim(parts[pos], {{ws}})), ' ', '_'), '-', '_'), '/', '_'), '.', '') AS clean_name
  FROM (
    SELECT file_name, parts, unnest(range(1, len(parts) + 1)) AS pos
    FROM (SELECT file_name,
                 string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r+$', ''), ',') AS parts
          FROM landing_lines WHERE line_no = 1) h
  ) x
),
header_names AS (
  SELECT file_name, list(clean_name ORDER BY position) AS names FROM header_fields GROUP BY file_name
),
data_lines AS (
  SELECT d.file_name, d.line_no, d.line, d.text, n.names,
         regexp_extract_all(',' || d.text, ',("(?:[^"]|"")*(?:"[^,]*)?|[^,"][^,]*|)', 1) AS fields
  FROM (SELECT file_name, line_no, line, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r+$', '') AS text
        FROM landing_lines WHERE line_no > 1) d
  LEFT JOIN header_names n ON d.file_name = n.file_name
),
judged AS (
  SELECT *,
         CASE WHEN names IS NULL THEN 'no_header'
              WHEN text = '' THEN 'empty_line'
              WHEN len(fields) <> len(names) THEN 'field_count' END AS reason
  FROM data_lines
),
unquoted AS (
  SELECT file_name, line_no, names,
         list_transform(
           list_transform(fields, lambda f: CASE WHEN f LIKE '"%'
             THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_extract(f, '^"(?:[^"]|"")*"?(.*)$', 1) ELSE f END),
           lambda f: CASE WHEN f NOT IN ('', 'NA', '#N/A', 'null', 'NaN', 'N/A', 'None') THEN f END) AS values
  FROM judged WHERE reason IS NULL
)
