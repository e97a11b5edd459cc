-- Silver after an early refresh and a full refresh of the trade source: the full refresh alone decides.
WITH l AS (
    SELECT file_path, line, CASE WHEN json_valid(line) AND json_type(line::JSON) = 'OBJECT' THEN line::JSON END AS j
    FROM landed_lines
    WHERE starts_with(file_path, 'binance/') AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
),
scan AS (
    SELECT file_path, line,
        json_extract_string(j, '$.ingested_at') AS ingested_at,
        json_extract_string(j, '$.payload.symbol') AS symbol,
        CASE WHEN json_type(j, '$.payload.trade_id') IN ('BIGINT', 'UBIGINT')
            THEN json_extract_string(j, '$.payload.trade_id')::BIGINT END AS trade_id,
        json_extract_string(j, '$.payload.price') AS price,
        json_extract_string(j, '$.payload.quantity') AS quantity,
        CASE WHEN json_type(j, '$.payload.trade_time_ms') IN ('BIGINT', 'UBIGINT')
            THEN json_extract_string(j, '$.payload.trade_time_ms')::BIGINT END AS trade_time_ms
    FROM l
),
kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trade_id
            ORDER BY TRY_CAST(ingested_at AS TIMESTAMPTZ) NULLS LAST, line, file_path) AS rn
        FROM scan WHERE symbol IS NOT NULL
    ) WHERE rn = 1
),
ticks AS (
    SELECT CASE WHEN trade_time_ms BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(trade_time_ms) END AS event_time,
        symbol, CASE WHEN regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND NOT isinf(TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price, CASE WHEN regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND NOT isinf(TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS quantity
    FROM kept WHERE symbol IS NOT NULL
),
new_bars AS (
SELECT date_trunc('minute', event_time) AS window_start, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
    symbol, avg(price) AS avg_price, stddev_samp(price) AS price_volatility, min(price) AS min_price, max(price) AS max_price,
    sum(quantity) AS total_volume, count(*) AS tick_count, 'binance' AS source
FROM ticks WHERE event_time IS NOT NULL
GROUP BY symbol, date_trunc('minute', event_time)
)
SELECT window_start, window_end, symbol, avg_price, price_volatility, min_price, max_price, total_volume, tick_count, source
FROM minute_bars WHERE source <> 'binance'
UNION ALL SELECT * FROM new_bars
