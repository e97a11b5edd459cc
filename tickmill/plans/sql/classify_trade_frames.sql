-- Status of every raw trade frame, the first rule that applies.
WITH f AS (
    SELECT recv_seq, ingested_at, CASE WHEN json_valid(value) THEN value::JSON END AS j
    FROM trade_frames
)
SELECT recv_seq, ingested_at,
    CASE
        WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
        WHEN coalesce(json_type(j, '$.data'), '') <> 'OBJECT' OR len(json_keys(j, '$.data')) = 0 THEN 'no_data'
        WHEN coalesce(json_type(j, '$.data.e'), '') <> 'VARCHAR'
            OR json_extract_string(j, '$.data.e') <> 'trade' THEN 'not_trade'
        WHEN NOT list_has_all(json_keys(j, '$.data'), ['s', 't', 'p', 'q', 'T', 'm']) THEN 'incomplete'
        ELSE 'ok'
    END AS status
FROM f
