WITH balance AS (
    SELECT topic, keyed, sum(n)::BIGINT AS messages, count(*) AS partitions, max(n) / sum(n) AS hottest_share
    FROM (SELECT topic, msg_key IS NOT NULL AS keyed, msg_partition, count(*) AS n FROM messages GROUP BY ALL)
    GROUP BY ALL
), pairs AS (
    SELECT topic, msg_key IS NOT NULL AS keyed, device_id,
        msg_partition = lag(msg_partition) OVER device AS together,
        msg_offset > lag(msg_offset) OVER device AS rises
    FROM timed_readings
    WHERE source = 'topic' AND device_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW device AS (PARTITION BY topic, msg_key IS NULL, device_id ORDER BY event_ts, msg_partition, msg_offset)
)
SELECT topic, keyed, messages, partitions, hottest_share,
    count(DISTINCT device_id) AS devices,
    count(*) FILTER (NOT together) AS split_pairs,
    count(*) FILTER (together AND rises) AS ordered_pairs,
    count(*) FILTER (together AND NOT rises) AS inverted_pairs
FROM balance LEFT JOIN pairs USING (topic, keyed)
GROUP BY ALL
