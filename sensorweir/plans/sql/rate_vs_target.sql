WITH windows AS (
    SELECT run_id, impl, make_timestamptz(epoch_us(ts) // 10000000 * 10000000) AS window_start,
        min(ts) AS ts, count(*) / 10 AS measured_rate
    FROM sends
    GROUP BY ALL
)
SELECT w.run_id, impl, window_start, measured_rate,
    coalesce(rate, 5) * if(impl = 'kpython', 1, coalesce(threads, 2)) AS target_rate,
    measured_rate / nullif(target_rate, 0) AS ratio
FROM windows w
LEFT JOIN setting_periods s ON s.run_id = w.run_id AND ts >= valid_from AND ts < coalesce(valid_to, 'infinity')
