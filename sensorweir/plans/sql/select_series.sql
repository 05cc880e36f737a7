SELECT target_id, metric, series, ts, labels['client_id'] AS client_id, value
FROM series_points
WHERE metric IN ('kafka_producer_message_rate', 'kafka_producer_error_rate') AND labels['topic'] = 'topic-json'
