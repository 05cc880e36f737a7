SELECT run_id, topic, client_id, make_timestamptz(epoch_us(ts) // 10000000 * 10000000) AS window_start,
    count(*) AS msg_count,
    count(*) FILTER (is_error) AS error_count,
    count(*) FILTER (is_dropped) AS dropped_count,
    count(*) / 10 AS rate,
    count(*) FILTER (is_error) / 10 AS error_rate,
    sum(coalesce(delay_us, 0)) / 1e6 / count(*) AS avg_delay
FROM sends
GROUP BY ALL
