SELECT target_id, series, step_ts, impl, instance, labels['client_id'] AS client_id, value
FROM series_steps
LEFT JOIN targets USING (target_id)
WHERE metric = 'kafka_producer_message_rate' AND labels['topic'] = 'topic-json'
