SELECT target_id, series, ts, impl, value
FROM series_points
LEFT JOIN targets USING (target_id)
WHERE metric = 'kafka_producer_error_rate' AND labels['topic'] = 'topic-parq'
    AND regexp_full_match(coalesce(impl, ''), '(kp.*|kafka)?')
