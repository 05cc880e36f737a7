WITH offsets AS (
    SELECT metric, target_id, ts, labels['topic'] AS topic, labels['partition'] AS part,
        if(metric = 'group_next_offset', labels['group'], NULL) AS consumer_group, max(value) AS value
    FROM labelled_samples
    WHERE isfinite(value)
    GROUP BY ALL
)
SELECT target_id, g.consumer_group, topic, ts, count(*) AS "partitions",
    sum(greatest(e.value - g.value, 0)) AS total_lag, max(greatest(e.value - g.value, 0)) AS max_lag
FROM offsets g
JOIN offsets e USING (target_id, ts, topic, part)
WHERE g.consumer_group IS NOT NULL AND e.metric = 'topic_end_offset'
GROUP BY ALL
