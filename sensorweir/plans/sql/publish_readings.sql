SELECT 'topic-json' AS topic, NULL::VARCHAR AS key, to_json(reading)::VARCHAR AS payload, reading.*
FROM (
    SELECT device_id, battery_level, motion_detected,
        replace(strftime(timezone('UTC', event_ts), '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '') AS "timestamp"
    FROM timed_readings
    WHERE source = 'archive'
) reading
