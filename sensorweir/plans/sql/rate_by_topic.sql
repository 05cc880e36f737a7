SELECT step_ts, labels['topic'] AS topic, sum(value) AS rate, count(*) AS series_count
FROM series_steps
WHERE metric = 'kafka_producer_message_rate'
GROUP BY ALL
