SELECT date, hour, count(*) AS readings, count(DISTINCT device_id) AS devices,
    count(*) FILTER (motion_detected) AS motion_events, min(battery_level) AS min_battery
FROM timed_readings
WHERE source = 'topic'
GROUP BY ALL
