SELECT topic, msg_partition, min(msg_offset) AS start_offset, max(msg_offset) + 1 AS end_offset, count(*) AS messages
FROM messages
GROUP BY ALL
