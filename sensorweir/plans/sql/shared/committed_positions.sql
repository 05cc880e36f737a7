SELECT topic, msg_partition, max(next_offset) AS next_offset
FROM batch_positions
WHERE "committed"
GROUP BY ALL
