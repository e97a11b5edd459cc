-- Deduplicated trades wrapped as Bronze records.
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
),
kept AS (
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY ingested_at, recv_seq) AS rn FROM trades
) WHERE rn = 1
)
SELECT strftime(ingested_at::TIMESTAMP, '%Y-%m-%dT%H:%M:%S')
        || CASE WHEN epoch_us(ingested_at) % 1000000 <> 0 THEN '.' || strftime(ingested_at::TIMESTAMP, '%f') ELSE '' END
        || '+00:00' AS ingested_at, 'binance' AS source,
    {'symbol': symbol, 'trade_id': trade_id, 'price': price, 'quantity': quantity,
     'trade_time_ms': trade_time_ms, 'is_buyer_maker': is_buyer_maker} AS payload
FROM kept
