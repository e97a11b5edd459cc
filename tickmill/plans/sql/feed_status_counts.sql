-- Raw messages per source, UTC ingest hour and status.
WITH f AS (
    SELECT recv_seq, ingested_at, CASE WHEN json_valid(value) THEN value::JSON END AS j
    FROM trade_frames
),
ct AS (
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
),
b AS (
    SELECT poll_id, requested_symbol, ingested_at, CASE WHEN json_valid(value) THEN value::JSON END AS j
    FROM quote_bodies
),
cq AS (
SELECT poll_id, requested_symbol, ingested_at,
    CASE
        WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
        WHEN list_has_any(json_keys(j), ['Note', 'Information']) THEN 'throttled'
        WHEN coalesce(json_type(j, '$."Global Quote"'), '') <> 'OBJECT'
            OR len(json_keys(j, '$."Global Quote"')) = 0 THEN 'no_quote'
        ELSE 'ok'
    END AS status
FROM b
)
SELECT source, hour_start, status, count(*) AS messages FROM (
    SELECT 'binance' AS source, date_trunc('hour', ingested_at) AS hour_start, status FROM ct
    UNION ALL
    SELECT 'alphavantage', date_trunc('hour', ingested_at), status FROM cq
) GROUP BY ALL
