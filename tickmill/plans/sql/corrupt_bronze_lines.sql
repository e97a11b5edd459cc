-- Lines that are neither blank nor a JSON object.
SELECT split_part(file_path, '/', 1) AS source, file_path, line
FROM landed_lines
WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
  AND NOT (coalesce(json_valid(line), false) AND json_type(CASE WHEN json_valid(line) THEN line END::JSON) = 'OBJECT')
