-- Replays per symbol and trade day in the parsed trade feed.
WITH f AS (
    SELECT recv_seq, ingested_at, CASE WHEN json_valid(value) THEN value::JSON END AS j
    FROM trade_frames
),
ok AS (
    SELECT * FROM f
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
FROM ok
)
SELECT symbol, epoch_ms(trade_time_ms)::DATE AS trade_date, count(*) AS frames, count(DISTINCT trade_id) AS distinct_trades,
    count(*) - count(DISTINCT trade_id) AS replays
FROM trades GROUP BY 1, 2
