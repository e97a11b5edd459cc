-- Line counts per landed file.
WITH c AS (
    SELECT file_path,
        regexp_replace(line, '^\s+|\s+$', '', 'g') = '' AS blank,
        coalesce(json_valid(line), false) AND json_type(CASE WHEN json_valid(line) THEN line END::JSON) = 'OBJECT' AS obj
    FROM landed_lines
)
SELECT split_part(file_path, '/', 1) AS source, split_part(file_path, '/', 2) AS ingest_date,
    regexp_replace(split_part(file_path, '/', 3), '\.jsonl$', '') AS ingest_hour,
    count(*) AS lines,
    count(*) FILTER (WHERE blank) AS blank_lines,
    count(*) FILTER (WHERE NOT blank AND NOT obj) AS corrupt_lines,
    count(*) FILTER (WHERE NOT blank AND obj) AS readable_lines
FROM c GROUP BY file_path
