WITH recent AS (
    SELECT * FROM series_steps
    WHERE (SELECT epoch_us(max(ts)) FROM metric_samples) - epoch_us(step_ts) BETWEEN 0 AND 899999999
)
SELECT if(metric = 'kafka_producer_message_rate', 'client_rate', 'client_errors') AS panel,
    target_id, series, labels['client_id'] AS legend, step_ts, value
FROM recent
WHERE metric IN ('kafka_producer_message_rate', 'kafka_producer_error_rate') AND labels['topic'] = 'topic-json'
UNION ALL
SELECT 'topic_rate', NULL, NULL, labels['topic'], step_ts, sum(value)
FROM recent
WHERE metric = 'kafka_producer_message_rate'
GROUP BY labels['topic'], step_ts
