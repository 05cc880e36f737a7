SELECT * FROM timed_readings WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
