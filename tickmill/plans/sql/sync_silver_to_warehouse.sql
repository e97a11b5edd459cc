-- The warehouse copy of the bar table, identical to it.
SELECT * FROM minute_bars
