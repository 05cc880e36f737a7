WITH distinct_readings AS (
    SELECT DISTINCT device_id, battery_level, motion_detected, "timestamp", event_ts, local_date,
        CASE WHEN battery_level BETWEEN 20 AND 100 THEN battery_level END AS plausible
    FROM device_events
    WHERE source = 'archive'
)
SELECT device_id, local_date, count(*) AS readings, count(*) FILTER (motion_detected) AS motion_events,
    min(plausible) AS min_battery, max(plausible) AS max_battery, avg(plausible) AS avg_battery,
    min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM distinct_readings
GROUP BY ALL
