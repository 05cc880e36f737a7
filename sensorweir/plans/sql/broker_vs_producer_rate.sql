WITH per_series AS (
    SELECT target_id, metric, series, labels['topic'] AS topic, minute_start, avg(value) AS mean,
        greatest(arg_max(value, ts) - arg_min(value, ts), 0)
            / nullif((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6, 0) AS growth
    FROM series_points
    GROUP BY ALL
)
SELECT site, topic, minute_start,
    sum(mean) FILTER (metric = 'kafka_producer_message_rate') AS producer_rate,
    sum(growth) FILTER (metric = 'topic_end_offset') AS broker_rate,
    broker_rate / nullif(producer_rate, 0) AS ratio
FROM per_series
LEFT JOIN targets USING (target_id)
GROUP BY site, topic, minute_start
HAVING coalesce(producer_rate, broker_rate) IS NOT NULL
