-- (2a + b) // 2b is a / b to the nearest integer, halves up.
SELECT run_id, topic,
    ((sum(length_us) OVER (PARTITION BY run_id, topic ORDER BY closed_at) + 5000) // 10000 * 0.01)::DECIMAL(18, 2) AS elapsed_seconds,
    ((2 * msg_count * 100000000 + length_us) // (2 * length_us) * 0.01)::DECIMAL(18, 2) AS rate,
    msg_count, error_count, dropped_count,
    ((2 * delay_us + 100 * msg_count) // (200 * msg_count) * 0.0001)::DECIMAL(18, 4) AS avg_delay
FROM reporting_windows
WHERE impl = 'kpython'
