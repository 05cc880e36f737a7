SELECT topic, msg_partition, end_offset, next_offset, end_offset - next_offset AS lag
FROM (SELECT topic, msg_partition, max(msg_offset) + 1 AS end_offset FROM messages GROUP BY ALL)
LEFT JOIN committed_positions USING (topic, msg_partition)
