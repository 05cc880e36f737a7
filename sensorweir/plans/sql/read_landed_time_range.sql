SELECT device_id, battery_level, motion_detected, event_ts, date, hour
FROM timed_readings
WHERE source = 'archive' AND local_date = DATE '2024-11-03'
