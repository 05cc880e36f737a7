SELECT run_id, client_id, seq, topic, impl, ts, is_error, is_dropped, delay_us,
    count(*) OVER message AS copies
FROM sends
WINDOW message AS (PARTITION BY run_id, client_id, seq)
QUALIFY row_number() OVER (message ORDER BY ts, is_error, is_dropped, delay_us, topic, impl) = 1
