SELECT step_ts, labels['topic'] AS topic, impl, sum(value) AS rate, count(*) AS series_count
FROM series_steps
JOIN targets USING (target_id)
WHERE metric = 'kafka_producer_message_rate' AND labels['topic'] = 'topic-json' AND impl IN ('ckafka', 'kpython')
GROUP BY ALL
