SELECT topic, make_timestamptz((epoch_us(ingest_ts) // 300000000 - back) * 300000000) AS window_start,
    count(*) AS messages,
    sum(coalesce(octet_length(msg_value), 0))::BIGINT AS payload_bytes,
    count(*) / 900 AS message_rate,
    payload_bytes / 900 AS byte_rate
FROM messages, range(3) slides(back)
GROUP BY topic, window_start
