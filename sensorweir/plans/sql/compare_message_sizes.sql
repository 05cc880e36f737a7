WITH sized AS (
    SELECT topic, ingest_ts, coalesce(octet_length(msg_value), 0) AS size,
        CASE WHEN size = 0 THEN 0 ELSE pow(2, ceil(log2(size)))::BIGINT END AS size_class,
        epoch_us(ingest_ts) - epoch_us(event_ts) AS latency
    FROM timed_readings
    WHERE source = 'topic'
)
SELECT topic, size_class, count(*) AS messages, sum(size)::BIGINT AS payload_bytes,
    count(*) / (10 * count(DISTINCT epoch_us(ingest_ts) // 10000000)) AS message_rate,
    sum(size) / (10 * count(DISTINCT epoch_us(ingest_ts) // 10000000)) AS byte_rate,
    count(latency) AS timed,
    list(latency ORDER BY latency)[(50 * count(latency) + 99) // 100] AS p50_latency_us,
    list(latency ORDER BY latency)[(99 * count(latency) + 99) // 100] AS p99_latency_us
FROM sized
GROUP BY topic, size_class
