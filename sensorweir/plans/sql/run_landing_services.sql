SELECT if(topic = 'topic-json', 'json', 'parquet') AS sink, date, hour,
    count(*) AS landed,
    count(*) FILTER (device_id IS NULL AND battery_level IS NULL AND motion_detected IS NULL AND "timestamp" IS NULL) AS blank
FROM timed_readings
WHERE topic IN ('topic-json', 'topic-parq')
GROUP BY ALL
