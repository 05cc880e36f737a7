SELECT run_id, client_id, seq, failed_at,
    min(ts) FILTER (NOT is_error AND epoch_us(ts) - epoch_us(failed_at) BETWEEN 1 AND 60000000) AS recovered_at,
    recovered_at IS NULL AS lost
FROM (SELECT *, min(ts) FILTER (is_error) OVER (PARTITION BY run_id, client_id, seq) AS failed_at FROM sends)
WHERE failed_at IS NOT NULL
GROUP BY run_id, client_id, seq, failed_at
