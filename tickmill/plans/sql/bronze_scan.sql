-- Landed trade lines read with the fixed trade schema.
WITH l AS (
    SELECT CASE WHEN json_valid(line) AND json_type(line::JSON) = 'OBJECT' THEN line::JSON END AS j
    FROM landed_lines
    WHERE starts_with(file_path, 'binance/') AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
)
SELECT
    json_extract_string(j, '$.ingested_at') AS ingested_at,
    json_extract_string(j, '$.source') AS source,
    json_extract_string(j, '$.payload.symbol') AS symbol,
    CASE WHEN json_type(j, '$.payload.trade_id') IN ('BIGINT', 'UBIGINT')
        THEN json_extract_string(j, '$.payload.trade_id')::BIGINT END AS trade_id,
    json_extract_string(j, '$.payload.price') AS price,
    json_extract_string(j, '$.payload.quantity') AS quantity,
    CASE WHEN json_type(j, '$.payload.trade_time_ms') IN ('BIGINT', 'UBIGINT')
        THEN json_extract_string(j, '$.payload.trade_time_ms')::BIGINT END AS trade_time_ms,
    json_extract_string(j, '$.payload.is_buyer_maker') AS is_buyer_maker
FROM l
