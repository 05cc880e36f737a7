SELECT topic, msg_partition, msg_offset,
    CASE
        WHEN device_id IS NULL AND battery_level IS NULL AND motion_detected IS NULL AND "timestamp" IS NULL THEN 'unreadable'
        WHEN regexp_full_match(device_id, 'iot_device_[0-9]+') IS NOT TRUE THEN 'bad_device'
        WHEN (battery_level BETWEEN 20 AND 100) IS NOT TRUE THEN 'bad_battery'
        WHEN motion_detected IS NULL THEN 'bad_motion'
        WHEN event_ts IS NULL THEN 'bad_time'
    END AS reason,
    octet_length(msg_value) AS payload_bytes
FROM timed_readings
WHERE source = 'topic' AND reason IS NOT NULL
