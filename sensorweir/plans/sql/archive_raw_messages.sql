SELECT value, make_timestamptz(epoch_us(ingest_ts) // 1000 * 1000) AS "timestamp"
FROM decoded_messages
WHERE topic = 'topic-json'
