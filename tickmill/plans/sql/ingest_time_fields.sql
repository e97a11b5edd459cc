-- ISO-8601 ingest text, UTC day and hour of every frame.
SELECT recv_seq,
    strftime(ingested_at::TIMESTAMP, '%Y-%m-%dT%H:%M:%S')
        || CASE WHEN epoch_us(ingested_at) % 1000000 <> 0 THEN '.' || strftime(ingested_at::TIMESTAMP, '%f') ELSE '' END
        || '+00:00' AS ingested_at_text,
    strftime(ingested_at::TIMESTAMP, '%Y-%m-%d') AS ingest_date,
    strftime(ingested_at::TIMESTAMP, '%H') AS ingest_hour
FROM trade_frames
