-- Time-ranged 5- and 15-minute means of bar prices per source and symbol.
SELECT source, symbol, window_start, avg_price,
    avg(avg_price) OVER (PARTITION BY source, symbol ORDER BY window_start
        RANGE BETWEEN INTERVAL 4 MINUTE PRECEDING AND CURRENT ROW) AS ma_5m,
    avg(avg_price) OVER (PARTITION BY source, symbol ORDER BY window_start
        RANGE BETWEEN INTERVAL 14 MINUTE PRECEDING AND CURRENT ROW) AS ma_15m
FROM minute_bars
