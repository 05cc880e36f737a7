WITH steps AS (
    SELECT "checkpoint", batch_id, batch_ts,
        lag(batch_id) OVER (PARTITION BY "checkpoint" ORDER BY batch_id) AS previous_id
    FROM batch_files
    WHERE batch_ts IS NOT NULL
    QUALIFY previous_id IS NOT NULL
)
SELECT s."checkpoint", s.batch_id, count(msg_offset) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
    max(epoch_us(s.batch_ts) - epoch_us(ingest_ts)) AS max_wait_us
FROM steps s
LEFT JOIN batch_positions own ON own."checkpoint" = s."checkpoint" AND own.batch_id = s.batch_id
LEFT JOIN batch_positions earlier ON earlier."checkpoint" = s."checkpoint" AND earlier.batch_id = previous_id
    AND earlier.topic = own.topic AND earlier.msg_partition = own.msg_partition
LEFT JOIN messages m ON m.topic = own.topic AND m.msg_partition = own.msg_partition
    AND msg_offset >= earlier.next_offset AND msg_offset < own.next_offset
GROUP BY ALL
