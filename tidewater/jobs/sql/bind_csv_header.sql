-- Header fields of each backup file (line 1 without one trailing CR and a leading
-- byte-order mark, split on every comma), cleaned, and whether the file's target
-- table declares a column of that name (ignoring case).
WITH h AS (
    SELECT file_name,
           regexp_extract(file_name, '([^/]+)_[0-9]+\.[Cc][Ss][Vv]$', 1) AS table_name,
           string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), ''),
                        ',') AS parts
    FROM csv_lines WHERE line_no = 1
), f AS (
    SELECT file_name, table_name, unnest(parts) AS raw,
           unnest(range(1, len(parts) + 1)) AS field_position
    FROM h
), c AS (
    SELECT DISTINCT table_name, lower(column_name) AS lname FROM column_catalog
)
SELECT f.file_name, CAST(f.field_position AS INTEGER) AS field_position,
       regexp_replace(replace(f.raw, '"', ''), '^\s+|\s+$', '', 'g') AS column_name,
       EXISTS (SELECT 1 FROM c WHERE c.table_name = f.table_name
               AND c.lname = lower(regexp_replace(replace(f.raw, '"', ''), '^\s+|\s+$', '', 'g')))
         AS matched
FROM f
