-- Each anomaly paired with its asset's bars within 30 minutes either side.
WITH stg AS (
    SELECT md5(concat_ws('-', coalesce(symbol, '<null>'),
            coalesce(strftime(window_start::TIMESTAMP, '%Y-%m-%d %H:%M:%S') || '+00', '<null>'))) AS price_tick_id,
        symbol, window_start, window_end, avg_price, price_volatility, min_price, max_price, total_volume, tick_count
    FROM minute_bars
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
SELECT a.price_tick_id AS anomaly_tick_id, adt.window_start AS anomaly_window_start, cdt.window_start,
    c.avg_price, c.price_volatility, c.price_range_pct
FROM fct a JOIN dt adt ON a.time_id = adt.time_id
JOIN fct c ON c.asset_id = a.asset_id
JOIN dt cdt ON c.time_id = cdt.time_id
WHERE a.price_range_pct > 10
  AND cdt.window_start BETWEEN adt.window_start - INTERVAL 30 MINUTE AND adt.window_start + INTERVAL 30 MINUTE
