WITH windows AS (
    SELECT run_id, make_timestamptz(epoch_us(ts) // 10000000 * 10000000) AS window_start, min(ts) AS ts,
        count(DISTINCT client_id) + bool_or(client_id IS NULL)::INTEGER AS active_threads
    FROM sends
    WHERE impl = 'ckafka'
    GROUP BY ALL
)
SELECT w.run_id, window_start, active_threads, coalesce(threads, 2) AS target_threads
FROM windows w
LEFT JOIN setting_periods s ON s.run_id = w.run_id AND ts >= valid_from AND ts < coalesce(valid_to, 'infinity')
