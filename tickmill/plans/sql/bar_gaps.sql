-- Runs of missing minutes between consecutive bars per source and symbol.
WITH p AS (
    SELECT source, symbol, window_start,
        lag(window_start) OVER (PARTITION BY source, symbol ORDER BY window_start) AS prev
    FROM minute_bars
)
SELECT source, symbol, prev + INTERVAL 1 MINUTE AS gap_start, window_start - INTERVAL 1 MINUTE AS gap_end,
    (epoch(window_start) - epoch(prev))::BIGINT // 60 - 1 AS missing_minutes
FROM p WHERE window_start > prev + INTERVAL 1 MINUTE
