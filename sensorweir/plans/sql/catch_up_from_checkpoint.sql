SELECT topic, msg_partition, msg_offset, device_id, battery_level, motion_detected, "timestamp", date, hour
FROM timed_readings
LEFT JOIN committed_positions USING (topic, msg_partition)
WHERE topic IN ('topic-json', 'topic-parq') AND (next_offset IS NULL OR msg_offset >= next_offset)
