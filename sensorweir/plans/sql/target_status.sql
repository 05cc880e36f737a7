SELECT metric, job, minute_start, min(value) AS status, count(DISTINCT target_id) AS targets,
    count(DISTINCT target_id) FILTER (value = 0) AS targets_down
FROM labelled_samples
LEFT JOIN targets USING (target_id)
WHERE (metric = 'up' OR ends_with(metric, '_up')) AND isfinite(value)
GROUP BY ALL
