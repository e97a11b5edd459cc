-- Landed lines: the first arrival of each keyed trade record, and every keyless line.
WITH l AS (
    SELECT file_path, line, split_part(file_path, '/', 1) AS source,
        CASE WHEN json_valid(line) AND json_type(line::JSON) = 'OBJECT' THEN line::JSON END AS j
    FROM landed_lines
),
k AS (
    SELECT file_path, line, source,
        json_extract_string(j, '$.ingested_at') AS ingested_at,
        json_extract_string(j, '$.payload.symbol') AS symbol,
        CASE WHEN json_type(j, '$.payload.trade_id') IN ('BIGINT', 'UBIGINT')
            THEN json_extract_string(j, '$.payload.trade_id')::BIGINT END AS trade_id
    FROM l
)
SELECT file_path, line FROM k WHERE trade_id IS NULL
UNION ALL
SELECT file_path, line FROM (
    SELECT *, row_number() OVER (PARTITION BY source, symbol, trade_id
        ORDER BY TRY_CAST(ingested_at AS TIMESTAMPTZ) NULLS LAST, line, file_path) AS rn
    FROM k WHERE trade_id IS NOT NULL
) WHERE rn = 1
