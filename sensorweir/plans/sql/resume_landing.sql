SELECT msg_partition, msg_offset, device_id, battery_level, motion_detected, "timestamp", date, hour
FROM timed_readings
WHERE topic = 'topic-parq'
