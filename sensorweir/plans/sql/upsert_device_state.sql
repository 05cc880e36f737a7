SELECT device_id, min(event_ts) OVER (PARTITION BY device_id) AS first_seen, event_ts AS last_seen,
    battery_level, motion_detected
FROM device_events
QUALIFY row_number() OVER (
    PARTITION BY device_id ORDER BY event_ts DESC, battery_level DESC NULLS LAST, motion_detected DESC NULLS LAST
) = 1
