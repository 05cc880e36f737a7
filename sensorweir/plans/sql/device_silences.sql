WITH paired AS (
    SELECT *, lead(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) AS resumed_at,
        epoch_us(coalesce(resumed_at, max(event_ts) OVER ())) - epoch_us(event_ts) AS silent_us
    FROM (SELECT DISTINCT device_id, event_ts FROM device_events WHERE source = 'archive')
)
SELECT device_id, event_ts AS silent_from, resumed_at, silent_us // 1000000 AS silent_seconds
FROM paired
WHERE silent_us > 21600000000
