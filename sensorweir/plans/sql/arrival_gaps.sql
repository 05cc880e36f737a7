SELECT run_id, client_id, seq, ts,
    epoch_us(lead(ts) OVER (PARTITION BY run_id, client_id ORDER BY ts, seq)) - epoch_us(ts) AS gap_us,
    epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY run_id)) AS elapsed_us
FROM sends
