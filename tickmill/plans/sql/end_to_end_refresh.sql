-- Both sources refreshed from Bronze, the star rebuilt, and the fact joined back to its dimensions.
WITH t_l AS (
    SELECT file_path, line, CASE WHEN json_valid(line) AND json_type(line::JSON) = 'OBJECT' THEN line::JSON END AS j
    FROM landed_lines
    WHERE starts_with(file_path, 'binance/') AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
),
t_scan AS (
    SELECT file_path, line,
        json_extract_string(j, '$.ingested_at') AS ingested_at,
        json_extract_string(j, '$.payload.symbol') AS symbol,
        CASE WHEN json_type(j, '$.payload.trade_id') IN ('BIGINT', 'UBIGINT')
            THEN json_extract_string(j, '$.payload.trade_id')::BIGINT END AS trade_id,
        json_extract_string(j, '$.payload.price') AS price,
        json_extract_string(j, '$.payload.quantity') AS quantity,
        CASE WHEN json_type(j, '$.payload.trade_time_ms') IN ('BIGINT', 'UBIGINT')
            THEN json_extract_string(j, '$.payload.trade_time_ms')::BIGINT END AS trade_time_ms
    FROM t_l
),
t_kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trade_id
            ORDER BY TRY_CAST(ingested_at AS TIMESTAMPTZ) NULLS LAST, line, file_path) AS rn
        FROM t_scan WHERE symbol IS NOT NULL
    ) WHERE rn = 1
),
t_ticks AS (
    SELECT CASE WHEN trade_time_ms BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(trade_time_ms) END AS event_time,
        symbol, CASE WHEN regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND NOT isinf(TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price, CASE WHEN regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND NOT isinf(TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS quantity
    FROM t_kept WHERE symbol IS NOT NULL
),
t_new_bars AS (
SELECT date_trunc('minute', event_time) AS window_start, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
    symbol, avg(price) AS avg_price, stddev_samp(price) AS price_volatility, min(price) AS min_price, max(price) AS max_price,
    sum(quantity) AS total_volume, count(*) AS tick_count, 'binance' AS source
FROM t_ticks WHERE event_time IS NOT NULL
GROUP BY symbol, date_trunc('minute', event_time)
),
q_l AS (
    SELECT file_path, line, CASE WHEN json_valid(line) AND json_type(line::JSON) = 'OBJECT' THEN line::JSON END AS j
    FROM landed_lines
    WHERE starts_with(file_path, 'alphavantage/') AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
),
q_scan AS (
    SELECT file_path, line,
        json_extract_string(j, '$.ingested_at') AS ingested_at,
        json_extract_string(j, '$.payload.symbol') AS symbol,
        json_extract_string(j, '$.payload.price') AS price,
        json_extract_string(j, '$.payload.volume') AS volume,
        json_extract_string(j, '$.payload.latest_trading_day') AS latest_trading_day
    FROM q_l
),
q_kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, latest_trading_day, price
            ORDER BY TRY_CAST(ingested_at AS TIMESTAMPTZ) NULLS LAST, line, file_path) AS rn
        FROM q_scan WHERE symbol IS NOT NULL
    ) WHERE rn = 1
),
q_ticks AS (
    SELECT TRY_CAST(ingested_at AS TIMESTAMPTZ)::TIMESTAMP AS event_time,
        symbol, CASE WHEN regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND NOT isinf(TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price, CASE WHEN regexp_full_match(regexp_replace(volume, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND NOT isinf(TRY_CAST(regexp_replace(volume, '^\s+|\s+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS quantity
    FROM q_kept WHERE symbol IS NOT NULL
),
q_new_bars AS (
SELECT date_trunc('minute', event_time) AS window_start, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
    symbol, avg(price) AS avg_price, stddev_samp(price) AS price_volatility, min(price) AS min_price, max(price) AS max_price,
    max(quantity) AS total_volume, count(*) AS tick_count, 'alphavantage' AS source
FROM q_ticks WHERE event_time IS NOT NULL
GROUP BY symbol, date_trunc('minute', event_time)
),
refreshed AS (
    SELECT window_start, window_end, symbol, avg_price, price_volatility, min_price, max_price, total_volume, tick_count, source
    FROM minute_bars WHERE source NOT IN ('binance', 'alphavantage')
    UNION ALL SELECT * FROM t_new_bars
    UNION ALL SELECT * FROM q_new_bars
),
stg AS (
    SELECT md5(concat_ws('-', coalesce(symbol, '<null>'),
            coalesce(strftime(window_start::TIMESTAMP, '%Y-%m-%d %H:%M:%S') || '+00', '<null>'))) AS price_tick_id,
        symbol, window_start, window_end, avg_price, price_volatility, min_price, max_price, total_volume, tick_count
    FROM refreshed
),
da AS (
    SELECT md5(coalesce(symbol, '<null>')) AS asset_id, symbol,
        CASE WHEN symbol LIKE '%USDT' THEN 'crypto' ELSE 'equity' END AS asset_class
    FROM (SELECT DISTINCT symbol FROM stg)
),
dt AS (
    SELECT md5(coalesce(strftime(window_start::TIMESTAMP, '%Y-%m-%d %H:%M:%S') || '+00', '<null>')) AS time_id,
        window_start, window_start::DATE AS date, hour(window_start) AS hour, minute(window_start) AS minute,
        dayofweek(window_start) + 1 AS day_of_week
    FROM (SELECT DISTINCT window_start FROM stg)
),
fct AS (
    SELECT stg.price_tick_id, da.asset_id, dt.time_id, stg.avg_price, stg.price_volatility, stg.min_price, stg.max_price,
        stg.total_volume, stg.tick_count,
        CASE WHEN stg.min_price = 0 THEN NULL ELSE (stg.max_price - stg.min_price) / stg.min_price * 100 END AS price_range_pct
    FROM stg LEFT JOIN da ON stg.symbol = da.symbol LEFT JOIN dt ON stg.window_start = dt.window_start
),
amp AS (
    SELECT da.symbol, da.asset_class, dt.window_start, dt.date, dt.hour, dt.minute, fct.avg_price, fct.price_volatility,
        fct.min_price, fct.max_price, fct.total_volume, fct.tick_count, fct.price_range_pct
    FROM fct LEFT JOIN da ON fct.asset_id = da.asset_id LEFT JOIN dt ON fct.time_id = dt.time_id
)
SELECT * FROM amp
