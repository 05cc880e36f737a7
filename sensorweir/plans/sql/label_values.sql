SELECT DISTINCT *
FROM (
    SELECT unnest(['topic', 'impl', 'instance']) AS label, unnest([labels['topic'], impl, instance]) AS label_value
    FROM metric_samples
    LEFT JOIN targets USING (target_id)
    WHERE metric = 'kafka_producer_message_rate'
)
WHERE label_value <> ''
