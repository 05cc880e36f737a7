WITH levels AS (
    SELECT device_id, event_ts, min(battery_level) AS charge
    FROM device_events
    WHERE source = 'archive' AND battery_level BETWEEN 20 AND 100
    GROUP BY ALL
), marked AS (
    SELECT *,
        coalesce(charge - lag(charge) OVER history > 10
            OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER history) > 86400000000, true) AS begins,
        (epoch_us(event_ts) - epoch_us(max(event_ts) OVER (PARTITION BY device_id))) / 3.6e9 AS x
    FROM levels
    WINDOW history AS (PARTITION BY device_id ORDER BY event_ts)
), discharge AS (
    SELECT * FROM marked QUALIFY event_ts >= max(event_ts) FILTER (begins) OVER (PARTITION BY device_id)
)
SELECT device_id, count(*) AS points, max(event_ts) AS last_seen, -regr_slope(charge, x) AS drain_per_hour,
    greatest((regr_intercept(charge, x) - 20) / drain_per_hour, 0) AS hours_left
FROM discharge
GROUP BY device_id
HAVING points >= 5 AND drain_per_hour >= 0.01
