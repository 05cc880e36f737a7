SELECT device_id, battery_level, motion_detected, "timestamp"
FROM parsed_messages
WHERE topic = 'topic-parq'
