-- Colon-joined dedupe key of every parsed trade and quote.
WITH tf AS (
    SELECT recv_seq, ingested_at, CASE WHEN json_valid(value) THEN value::JSON END AS j
    FROM trade_frames
),
tok AS (
    SELECT * FROM tf
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
      AND coalesce(json_type(j, '$.data'), '') = 'OBJECT' AND len(json_keys(j, '$.data')) > 0
      AND coalesce(json_type(j, '$.data.e'), '') = 'VARCHAR' AND json_extract_string(j, '$.data.e') = 'trade'
      AND list_has_all(json_keys(j, '$.data'), ['s', 't', 'p', 'q', 'T', 'm'])
),
trades AS (
SELECT recv_seq, ingested_at,
    json_extract_string(j, '$.data.s') AS symbol,
    TRY_CAST(json_extract_string(j, '$.data.t') AS BIGINT) AS trade_id,
    json_extract_string(j, '$.data.p') AS price,
    json_extract_string(j, '$.data.q') AS quantity,
    TRY_CAST(json_extract_string(j, '$.data.T') AS BIGINT) AS trade_time_ms,
    TRY_CAST(json_extract_string(j, '$.data.m') AS BOOLEAN) AS is_buyer_maker
FROM tok
),
qb AS (
    SELECT poll_id, ingested_at, CASE WHEN json_valid(value) THEN value::JSON END AS j
    FROM quote_bodies
),
qok AS (
    SELECT * FROM qb
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
      AND NOT list_has_any(json_keys(j), ['Note', 'Information'])
      AND coalesce(json_type(j, '$."Global Quote"'), '') = 'OBJECT' AND len(json_keys(j, '$."Global Quote"')) > 0
),
quotes AS (
SELECT poll_id, ingested_at,
    json_extract_string(j, '$."Global Quote"."01. symbol"') AS symbol,
    json_extract_string(j, '$."Global Quote"."05. price"') AS price,
    json_extract_string(j, '$."Global Quote"."06. volume"') AS volume,
    json_extract_string(j, '$."Global Quote"."07. latest trading day"') AS latest_trading_day,
    json_extract_string(j, '$."Global Quote"."08. previous close"') AS previous_close,
    json_extract_string(j, '$."Global Quote"."10. change percent"') AS change_percent
FROM qok
)
SELECT 'binance' AS source, recv_seq AS row_id,
    coalesce(symbol, 'None') || ':' || coalesce(trade_id::VARCHAR, 'None') AS dedupe_key
FROM trades
UNION ALL
SELECT 'alphavantage', poll_id,
    coalesce(symbol, 'None') || ':' || coalesce(latest_trading_day, 'None') || ':' || coalesce(price, 'None')
FROM quotes
