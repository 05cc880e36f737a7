WITH deliveries AS (
    SELECT delivered_at,
        max(max(epoch_us(ts))) OVER (ORDER BY delivered_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000000 AS watermark,
        max(max(epoch_us(ts))) OVER () - 60000000 AS last_watermark
    FROM send_deliveries
    GROUP BY delivered_at
), windowed AS (
    SELECT *, epoch_us(ts) // 10000000 * 10000000 + 10000000 AS window_end FROM send_deliveries
)
SELECT topic, client_id, make_timestamptz(window_end - 10000000) AS window_start,
    count(*) AS msg_count,
    count(*) FILTER (is_error) AS error_count,
    count(*) FILTER (is_dropped) AS dropped_count,
    count(*) / 10 AS rate,
    count(*) FILTER (is_error) / 10 AS error_rate,
    sum(coalesce(delay_us, 0)) / 1e6 / count(*) AS avg_delay
FROM windowed JOIN deliveries USING (delivered_at)
WHERE coalesce(window_end > watermark, true) AND window_end <= last_watermark
GROUP BY ALL
