WITH stops AS (
    SELECT run_id, topic, client_id, max(ts) AS stopped_at FROM sends WHERE impl = 'ckafka' GROUP BY ALL
), last_windows AS (
    SELECT * FROM reporting_windows WHERE impl = 'ckafka'
    QUALIFY closed_at = max(closed_at) OVER (PARTITION BY run_id, topic, client_id)
)
SELECT s.run_id, s.topic, s.client_id,
    'kafka_producer_' || unnest(['message_rate', 'error_rate', 'avg_delay', 'dropped_messages']) AS metric,
    stopped_at,
    unnest([msg_count / (length_us / 1e6), error_count / (length_us / 1e6), delay_us / 1e6 / msg_count, dropped_count]) AS last_value,
    unnest([0, 0, 0, dropped_count::DOUBLE]) AS value
FROM stops s
LEFT JOIN last_windows w ON w.run_id = s.run_id AND w.topic = s.topic AND w.client_id IS NOT DISTINCT FROM s.client_id
