SELECT *,
    value < lag(value) OVER history AS was_reset,
    if(was_reset, value, value - lag(value) OVER history) AS increase
FROM series_points
WINDOW history AS (PARTITION BY target_id, metric, series ORDER BY ts)
QUALIFY epoch_us(ts) - epoch_us(lag(ts) OVER history) <= 60000000
