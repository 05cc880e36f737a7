SELECT device_id, event_ts, battery_level, motion_detected, source
FROM device_events
QUALIFY row_number() OVER (
    PARTITION BY device_id, event_ts ORDER BY source, battery_level DESC NULLS LAST, motion_detected DESC NULLS LAST
) = 1
