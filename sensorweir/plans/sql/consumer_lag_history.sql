SELECT "checkpoint", batch_id, p.topic, p.msg_partition, batch_ts, next_offset,
    max(msg_offset) + 1 AS end_offset, max(msg_offset + 1 - next_offset) AS lag
FROM batch_positions p
LEFT JOIN messages m ON m.topic = p.topic AND m.msg_partition = p.msg_partition AND ingest_ts <= batch_ts
GROUP BY ALL
