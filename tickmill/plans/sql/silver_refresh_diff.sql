-- Trade bars a refresh would add, remove or change; doubles equal within relative 1e-9.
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
),
old AS (SELECT *, true AS present FROM minute_bars WHERE source = 'binance'),
new AS (SELECT *, true AS present FROM new_bars),
j AS (
    SELECT coalesce(o.symbol, n.symbol) AS symbol, CASE WHEN o.present THEN o.window_start ELSE n.window_start END AS window_start,
        o.present AS in_old, n.present AS in_new, o.tick_count AS old_tick_count, n.tick_count AS new_tick_count,
        ((o.avg_price IS NULL AND n.avg_price IS NULL) OR (o.avg_price IS NOT NULL AND n.avg_price IS NOT NULL AND (o.avg_price = n.avg_price OR abs(o.avg_price - n.avg_price) <= 1e-9 * greatest(abs(o.avg_price), abs(n.avg_price)))))
        AND ((o.price_volatility IS NULL AND n.price_volatility IS NULL) OR (o.price_volatility IS NOT NULL AND n.price_volatility IS NOT NULL AND (o.price_volatility = n.price_volatility OR abs(o.price_volatility - n.price_volatility) <= 1e-9 * greatest(abs(o.price_volatility), abs(n.price_volatility)))))
        AND ((o.min_price IS NULL AND n.min_price IS NULL) OR (o.min_price IS NOT NULL AND n.min_price IS NOT NULL AND (o.min_price = n.min_price OR abs(o.min_price - n.min_price) <= 1e-9 * greatest(abs(o.min_price), abs(n.min_price)))))
        AND ((o.max_price IS NULL AND n.max_price IS NULL) OR (o.max_price IS NOT NULL AND n.max_price IS NOT NULL AND (o.max_price = n.max_price OR abs(o.max_price - n.max_price) <= 1e-9 * greatest(abs(o.max_price), abs(n.max_price)))))
        AND ((o.total_volume IS NULL AND n.total_volume IS NULL) OR (o.total_volume IS NOT NULL AND n.total_volume IS NOT NULL AND (o.total_volume = n.total_volume OR abs(o.total_volume - n.total_volume) <= 1e-9 * greatest(abs(o.total_volume), abs(n.total_volume)))))
        AND ((o.tick_count IS NULL AND n.tick_count IS NULL) OR (o.tick_count IS NOT NULL AND n.tick_count IS NOT NULL AND (o.tick_count = n.tick_count OR abs(o.tick_count - n.tick_count) <= 1e-9 * greatest(abs(o.tick_count), abs(n.tick_count))))) AS unchanged
    FROM old o FULL OUTER JOIN new n
        ON o.symbol IS NOT DISTINCT FROM n.symbol AND o.window_start IS NOT DISTINCT FROM n.window_start
)
SELECT symbol, window_start,
    CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed' ELSE 'changed' END AS change,
    old_tick_count, new_tick_count
FROM j WHERE in_old IS NULL OR in_new IS NULL OR NOT unchanged
