SELECT key, value, ingest_ts AS "timestamp"
FROM decoded_messages
WHERE topic = 'test-topic'
