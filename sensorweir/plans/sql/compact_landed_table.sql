-- The file counts depend on how the stream was batched, and are left out.
SELECT date, hour, count(*) AS readings, sum(battery_level)::BIGINT AS battery_sum
FROM timed_readings
WHERE topic = 'topic-parq'
GROUP BY ALL
