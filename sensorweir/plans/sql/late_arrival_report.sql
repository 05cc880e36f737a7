SELECT topic, make_timestamptz(epoch_us(ingest_ts) // 3600000000 * 3600000000) AS hour_start,
    count(*) FILTER (delay IS NULL) AS no_time,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay BETWEEN 0 AND 10000000) AS prompt,
    count(*) FILTER (delay > 10000000 AND delay <= 3600000000) AS late,
    count(*) FILTER (delay > 3600000000) AS very_late,
    max(delay) AS max_delay_us
FROM (SELECT *, epoch_us(ingest_ts) - epoch_us(event_ts) AS delay FROM timed_readings WHERE source = 'topic')
GROUP BY ALL
