SELECT topic, msg_partition, msg_offset, count(*) OVER payload AS copies,
    ingest_ts AS first_ts, max(ingest_ts) OVER payload AS last_ts
FROM messages
WHERE octet_length(msg_value) > 0
WINDOW payload AS (PARTITION BY topic, msg_value)
QUALIFY copies > 1 AND row_number() OVER (payload ORDER BY ingest_ts, msg_partition, msg_offset) = 1
