WITH marked AS (
    SELECT device_id, event_ts,
        epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts)) > 300000000 AS opens
    FROM device_events
    WHERE source = 'archive' AND motion_detected
)
SELECT device_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY event_ts) AS episode FROM marked)
GROUP BY device_id, episode
