-- The bar table, unchanged.
SELECT * FROM minute_bars
