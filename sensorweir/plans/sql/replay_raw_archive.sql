SELECT date, hour, count(*) AS readings, count(DISTINCT device_id) AS devices,
    make_timestamptz(max(epoch_us(ingest_ts)) // 1000 * 1000) AS last_ingest_ts
FROM timed_readings
WHERE topic = 'topic-json'
GROUP BY ALL
