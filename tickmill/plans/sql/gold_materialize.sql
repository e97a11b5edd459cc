-- Published objects of the star with their row counts.
SELECT 'stg_price_ticks' AS name, 'view' AS kind, count(*) AS row_count FROM minute_bars
UNION ALL SELECT 'dim_asset', 'table', count(DISTINCT symbol) + max(CASE WHEN symbol IS NULL THEN 1 ELSE 0 END) FROM minute_bars
UNION ALL SELECT 'dim_time', 'table', count(DISTINCT window_start) + max(CASE WHEN window_start IS NULL THEN 1 ELSE 0 END) FROM minute_bars
UNION ALL SELECT 'fct_price_ticks', 'table', count(*) FROM minute_bars
