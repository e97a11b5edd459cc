-- One-minute bars of all landed quote ticks, volume the largest running total.
WITH l AS (
    SELECT file_path, line, CASE WHEN json_valid(line) AND json_type(line::JSON) = 'OBJECT' THEN line::JSON END AS j
    FROM landed_lines
    WHERE starts_with(file_path, 'alphavantage/') AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
),
scan AS (
    SELECT file_path, line,
        json_extract_string(j, '$.ingested_at') AS ingested_at,
        json_extract_string(j, '$.payload.symbol') AS symbol,
        json_extract_string(j, '$.payload.price') AS price,
        json_extract_string(j, '$.payload.volume') AS volume,
        json_extract_string(j, '$.payload.latest_trading_day') AS latest_trading_day
    FROM l
),
ticks AS (
    SELECT TRY_CAST(ingested_at AS TIMESTAMPTZ)::TIMESTAMP AS event_time,
        symbol, CASE WHEN regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND NOT isinf(TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price, CASE WHEN regexp_full_match(regexp_replace(volume, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND NOT isinf(TRY_CAST(regexp_replace(volume, '^\s+|\s+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS quantity
    FROM scan WHERE symbol IS NOT NULL
)
SELECT date_trunc('minute', event_time) AS window_start, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
    symbol, avg(price) AS avg_price, stddev_samp(price) AS price_volatility, min(price) AS min_price, max(price) AS max_price,
    max(quantity) AS total_volume, count(*) AS tick_count, 'alphavantage' AS source
FROM ticks WHERE event_time IS NOT NULL
GROUP BY symbol, date_trunc('minute', event_time)
