SELECT run_id, topic, client_id,
    'kafka_producer_' || unnest(['message_rate', 'error_rate', 'dropped_messages', 'avg_delay']) AS metric,
    closed_at AS ts,
    unnest([msg_count / (length_us / 1e6), error_count / (length_us / 1e6), dropped_count, delay_us / 1e6 / msg_count]) AS value
FROM reporting_windows
WHERE impl = 'ckafka'
