-- First arrival per (symbol, trading day, price text) among parsed quotes.
WITH b AS (
    SELECT poll_id, ingested_at, CASE WHEN json_valid(value) THEN value::JSON END AS j
    FROM quote_bodies
),
ok AS (
    SELECT * FROM b
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
      AND NOT list_has_any(json_keys(j), ['Note', 'Information'])
      AND coalesce(json_type(j, '$."Global Quote"'), '') = 'OBJECT' AND len(json_keys(j, '$."Global Quote"')) > 0
),
quotes AS (
    SELECT poll_id, ingested_at,
        json_extract_string(j, '$."Global Quote"."01. symbol"') AS symbol,
        json_extract_string(j, '$."Global Quote"."05. price"') AS price,
        json_extract_string(j, '$."Global Quote"."06. volume"') AS volume,
        json_extract_string(j, '$."Global Quote"."07. latest trading day"') AS latest_trading_day,
        json_extract_string(j, '$."Global Quote"."08. previous close"') AS previous_close,
        json_extract_string(j, '$."Global Quote"."10. change percent"') AS change_percent
    FROM ok
)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, latest_trading_day, price ORDER BY ingested_at, poll_id) AS rn
    FROM quotes
) WHERE rn = 1
