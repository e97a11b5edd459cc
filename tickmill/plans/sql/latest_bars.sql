-- The 20 newest bars; ties by symbol, then source.
SELECT * FROM minute_bars ORDER BY window_start DESC, symbol, source LIMIT 20
