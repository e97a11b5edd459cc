-- Landed trade lines after the replay drop whose ingest hour is after their event hour.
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
)
SELECT symbol, date_trunc('minute', epoch_ms(trade_time_ms)) AS window_start, count(*) AS late_ticks,
    max(floor(epoch_us(TRY_CAST(ingested_at AS TIMESTAMPTZ)) / 1000)::BIGINT - trade_time_ms) AS max_lag_ms
FROM kept
WHERE trade_time_ms IS NOT NULL
  AND TRY_STRPTIME(split_part(file_path, '/', 2) || ' ' || regexp_extract(split_part(file_path, '/', 3), '^([0-9]{2})\.jsonl$', 1), '%Y-%m-%d %H')
      > date_trunc('hour', epoch_ms(trade_time_ms))
GROUP BY 1, 2
