WITH levels AS (
    SELECT device_id, event_ts, min(battery_level) AS charge
    FROM device_events
    WHERE source = 'topic' AND battery_level BETWEEN 0 AND 100
    GROUP BY ALL
), followed AS (
    SELECT *, min(event_ts) FILTER (charge >= 50) OVER (PARTITION BY device_id ORDER BY event_ts DESC) AS cleared_at
    FROM levels
)
SELECT device_id, min(event_ts) AS opened_at, cleared_at, min(charge) AS min_battery
FROM followed
WHERE charge <= 30
GROUP BY ALL
