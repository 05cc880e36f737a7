SELECT *, epoch_us(lead(ts) OVER (PARTITION BY run_id, client_id ORDER BY ts)) - epoch_us(ts) AS gap_us
FROM (SELECT DISTINCT run_id, client_id, ts FROM sends)
QUALIFY gap_us IS NOT NULL
