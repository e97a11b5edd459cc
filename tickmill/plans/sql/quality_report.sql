-- Every check on the star built from Silver, one audit row each.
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
),
c(check_name, model, kind, failures) AS (
    VALUES
    ('unique_stg_price_tick_id', 'stg_price_ticks', 'gate', (SELECT count(*) FROM (SELECT price_tick_id FROM stg WHERE price_tick_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))),
    ('not_null_stg_price_tick_id', 'stg_price_ticks', 'gate', (SELECT count(*) FROM stg WHERE price_tick_id IS NULL)),
    ('not_null_stg_symbol', 'stg_price_ticks', 'gate', (SELECT count(*) FROM stg WHERE symbol IS NULL)),
    ('not_null_stg_window_start', 'stg_price_ticks', 'gate', (SELECT count(*) FROM stg WHERE window_start IS NULL)),
    ('not_null_stg_avg_price', 'stg_price_ticks', 'gate', (SELECT count(*) FROM stg WHERE avg_price IS NULL)),
    ('unique_dim_asset_asset_id', 'dim_asset', 'gate', (SELECT count(*) FROM (SELECT asset_id FROM da WHERE asset_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))),
    ('unique_dim_asset_symbol', 'dim_asset', 'gate', (SELECT count(*) FROM (SELECT symbol FROM da WHERE symbol IS NOT NULL GROUP BY 1 HAVING count(*) > 1))),
    ('not_null_dim_asset_asset_id', 'dim_asset', 'gate', (SELECT count(*) FROM da WHERE asset_id IS NULL)),
    ('not_null_dim_asset_symbol', 'dim_asset', 'gate', (SELECT count(*) FROM da WHERE symbol IS NULL)),
    ('unique_dim_time_time_id', 'dim_time', 'gate', (SELECT count(*) FROM (SELECT time_id FROM dt WHERE time_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))),
    ('not_null_dim_time_time_id', 'dim_time', 'gate', (SELECT count(*) FROM dt WHERE time_id IS NULL)),
    ('unique_fct_price_tick_id', 'fct_price_ticks', 'gate', (SELECT count(*) FROM (SELECT price_tick_id FROM fct WHERE price_tick_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))),
    ('not_null_fct_price_tick_id', 'fct_price_ticks', 'gate', (SELECT count(*) FROM fct WHERE price_tick_id IS NULL)),
    ('not_null_fct_asset_id', 'fct_price_ticks', 'gate', (SELECT count(*) FROM fct WHERE asset_id IS NULL)),
    ('not_null_fct_time_id', 'fct_price_ticks', 'gate', (SELECT count(*) FROM fct WHERE time_id IS NULL)),
    ('not_null_fct_avg_price', 'fct_price_ticks', 'gate', (SELECT count(*) FROM fct WHERE avg_price IS NULL)),
    ('relationships_fct_asset_id', 'fct_price_ticks', 'gate', (SELECT count(*) FROM fct WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM da WHERE asset_id IS NOT NULL))),
    ('relationships_fct_time_id', 'fct_price_ticks', 'gate', (SELECT count(*) FROM fct WHERE time_id IS NOT NULL AND time_id NOT IN (SELECT time_id FROM dt WHERE time_id IS NOT NULL))),
    ('price_range_within_bounds', 'fct_price_ticks', 'signal', (SELECT count(*) FROM fct WHERE price_range_pct > 10))
)
SELECT 'r1' AS run_id, TIMESTAMPTZ '2026-03-16 00:00:00+00' AS run_at, check_name, model, kind, failures,
    CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM c
