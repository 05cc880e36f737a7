SELECT step_ts, impl, sum(value) AS rate, count(*) AS series_count
FROM series_steps
LEFT JOIN targets USING (target_id)
WHERE metric = 'kafka_producer_message_rate' AND labels['topic'] = 'topic-parq'
GROUP BY ALL
