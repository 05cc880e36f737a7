SELECT device_id, battery_level, motion_detected, "timestamp", date, hour
FROM timed_readings
WHERE source = 'archive'
