-- Each series' latest value at every 10-second step at which that is under 60 seconds old.
SELECT target_id, metric, series, labels, value, ts AS sample_ts,
    make_timestamptz((epoch_us(ts) // 10000000 + ahead) * 10000000) AS step_ts
FROM series_points, range(7) steps(ahead)
WHERE epoch_us(step_ts) - epoch_us(ts) BETWEEN 0 AND 59999999
QUALIFY ts = max(ts) OVER (PARTITION BY target_id, metric, series, step_ts)
